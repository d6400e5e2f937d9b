"""Array expressions whose SQL length does not depend on the array size."""


def bind_once(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``, however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def total(values: str, zero: str = "0D") -> str:
    """Sum an array from left to right, using the type of ``zero``."""
    return f"aggregate({values}, {zero}, (so_far, next) -> so_far + next)"


def add_elementwise(left: str, right: str) -> str:
    """Return the element-wise sum of two arrays of equal length."""
    return f"zip_with({left}, {right}, (one, other) -> one + other)"


def dense(entries: str, size: int) -> str:
    """Expand sorted sparse (``place``, ``n``) structs into a dense, zero-filled array of counts."""
    zero_padding = (
        "array_repeat(0L, int(entry.place - coalesce(get(known, i - 1).place, -1) - 1))"
    )
    dense_counts = f"flatten(transform(known, (entry, i) -> concat({zero_padding}, array(entry.n))))"
    with_sentinel = f"concat({entries}, array(named_struct('place', {size}, 'n', 0L)))"
    return bind_once("known", with_sentinel, f"slice({dense_counts}, 1, {size})")

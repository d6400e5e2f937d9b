"""Text expressions: Unicode normalisation, word splitting, script ratios and hashing."""

from paireval.settings import ScriptRule

# Whitespace for use in a character class under the (?U) flag: the Unicode White_Space
# property plus the four information separators. Zero-width characters are not whitespace.
_WHITESPACE_CHARS = r"\s\x1c-\x1f"
_NON_WHITESPACE_RANGE = r"[\xa1-\x{167f}]"

WORD_PATTERN = rf"(?U)[^{_WHITESPACE_CHARS}]+"

SCRIPT_BLOCK_SIZE = 128
# The blocks up to U+0FFF cover Latin, Greek, Cyrillic, Arabic and all the Indic scripts.
_COMMON_BLOCKS = range(0, 0x1000, SCRIPT_BLOCK_SIZE)


def normalise_nfc(text: str) -> str:
    """Apply Unicode NFC normalisation; null becomes an empty string.

    Spark SQL has no built-in for this, so it calls the ICU library bundled with Spark. The
    optimiser does not push filters past a ``reflect`` call, so filter before normalising.
    """
    return f"reflect('com.ibm.icu.text.Normalizer', 'compose', coalesce({text}, ''), false)"


def collapse_whitespace(text: str) -> str:
    """Replace each run of whitespace with one space and trim; null becomes an empty string.

    Most texts contain only single ASCII spaces, and checking that costs half as much as replacing.
    """
    is_collapsed = rf"{text} RLIKE r'\A(?:{_NON_WHITESPACE_RANGE}*+[ -~]*+)*+\z' AND NOT contains({text}, '  ')"
    collapsed = (
        rf"regexp_replace(coalesce({text}, ''), r'(?U)[{_WHITESPACE_CHARS}]+', ' ')"
    )
    return f"trim(IF({is_collapsed}, {text}, {collapsed}))"


def normalise_text(text: str) -> str:
    """Collapse whitespace and apply NFC, giving the canonical form for comparing sentences."""
    return normalise_nfc(collapse_whitespace(text))


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, r'(?U)\A[{_WHITESPACE_CHARS}]++|(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]++\z', '')"


def trim_and_lower(text: str) -> str:
    """Trim and lowercase the text, giving the canonical form for comparing user-entered names."""
    return f"lower({trimmed(text)})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or all whitespace, i.e. empty after normalisation."""
    return rf"(coalesce({text}, '') NOT RLIKE r'(?U)[^{_WHITESPACE_CHARS}]')"


def words(text: str) -> str:
    """Split the text into words on whitespace; null returns an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD_PATTERN}', 0)"


def word_count(collapsed_text: str) -> str:
    """Count the words in a text whose whitespace is already collapsed."""
    n_spaces = (
        f"octet_length({collapsed_text}) - octet_length(replace({collapsed_text}, ' '))"
    )
    return f"IF({collapsed_text} = '', 0, {n_spaces} + 1)"


def extract_letters(text: str) -> str:
    """Keep only letters (Unicode category L), dropping vowel signs, digits and punctuation."""
    return rf"regexp_replace({text}, r'\PL+', '')"


def script_ratio(text: str, script: ScriptRule = ScriptRule()) -> str:
    """Return the fraction of letters in the expected Unicode block, or 0 if there are no letters.

    Most texts have no letters outside the block, which one regex match detects without counting.
    """
    block_range = _code_point_range(script.first_code_point, script.last_code_point)
    script_letters = rf"regexp_replace({text}, r'[[^{block_range}]\PL]+', '')"
    return rf"""CASE
        WHEN {text} NOT RLIKE r'\A(?:[{block_range}]*+\PL*+)*+\z'
            THEN length({script_letters}) / length({extract_letters(text)})
        WHEN {text} RLIKE r'\pL' THEN 1D
        ELSE 0D
    END"""


def letter_runs(text: str) -> str:
    """Split the text's letters into runs that each fall within one block of 128 code points."""
    run_patterns = (
        f"[{_code_point_range(start, start + SCRIPT_BLOCK_SIZE - 1)}]+"
        for start in _COMMON_BLOCKS
    )
    return (
        f"regexp_extract_all({extract_letters(text)}, r'{'|'.join(run_patterns)}|.', 0)"
    )


def digest(*texts: str) -> str:
    """Return the 32-byte SHA-256 hash of the combined texts, treating null as empty.

    Used instead of the texts as a grouping or join key to reduce shuffle size. Each text is
    length-prefixed, so its content cannot be mistaken for a separator.
    """
    parts = (
        f"string(octet_length(coalesce({text}, ''))), coalesce({text}, '')"
        for text in texts
    )
    # coalesce makes the result non-nullable, so the optimiser does not rehash for a null check.
    return f"coalesce(unhex(sha2(concat_ws(':', {', '.join(parts)}), 256)), X'')"


def pair_key(premise: str, hypothesis: str) -> str:
    """Join both texts into a readable key, delimited by the unit separator symbol (U+241F)."""
    return f"concat({premise}, '\u241f', {hypothesis})"


def _code_point_range(first: int, last: int) -> str:
    return rf"\x{{{first:x}}}-\x{{{last:x}}}"

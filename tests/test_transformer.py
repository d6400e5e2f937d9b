"""Test that an ONNX model receives each encoded pair with correct padding, mask and segment IDs."""

import pytest

from paireval.plans import datasets, scoring
from tests.comparing import assert_same_rows, collect_rows

pytest.importorskip("onnxruntime")

INT64, INTEGER_ATTRIBUTE, LIST_ATTRIBUTE = 7, 2, 7


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def message(*fields):
    """Encode (field number, value) pairs as a protobuf message, avoiding a dependency on onnx."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_row_sum_model():
    """Build a stub model whose logits are row sums of the masked IDs, mask and token type IDs."""

    def make_node(op_type, inputs, output, *attributes):
        io_fields = [*((1, name) for name in inputs), (2, output)]
        return 1, message(
            *io_fields, (4, op_type), *((5, attribute) for attribute in attributes)
        )

    def make_tensor_info(name):
        return message((1, name), (2, message((1, message((1, INT64))))))

    reduce_axes = message((1, "axes"), (8, 1), (20, LIST_ATTRIBUTE))
    concat_axis = message((1, "axis"), (3, 1), (20, INTEGER_ATTRIBUTE))
    reduce_inputs = ["masked_ids", "attention_mask", "token_type_ids"]
    graph = message(
        make_node("Mul", ["input_ids", "attention_mask"], "masked_ids"),
        *(
            make_node("ReduceSum", [name], f"sum_{name}", reduce_axes)
            for name in reduce_inputs
        ),
        make_node(
            "Concat", [f"sum_{name}" for name in reduce_inputs], "logits", concat_axis
        ),
        (2, "sums"),
        *(
            (11, make_tensor_info(name))
            for name in ["input_ids", "attention_mask", "token_type_ids"]
        ),
        (12, make_tensor_info("logits")),
    )
    return message((1, 7), (7, graph), (8, message((2, 11))))


def test_onnx_model_inputs_match_encoded_pairs(spark, odd_dir, tmp_path):
    model_path = tmp_path / "sums.onnx"
    model_path.write_bytes(build_row_sum_model())
    expected = []
    for pair in collect_rows(datasets.encode_pairs(spark, odd_dir)):
        ids = pair["token_ids"]
        sums = [sum(ids), len(ids), len(ids) - pair["first_segment"]]
        expected.append({"pair_id": pair["pair_id"], "sums": sums})
    scored_df = scoring.score_pairs(spark, odd_dir, model=str(model_path))
    assert_same_rows(
        scored_df.selectExpr("pair_id", "CAST(logits AS ARRAY<BIGINT>) sums"), expected
    )

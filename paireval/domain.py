"""Constants shared by all jobs: classes, splits and key columns."""

# Default classes, used when a data directory does not define its own.
CLASS_NAMES = ("entailment", "neutral", "contradiction")
N_CLASSES = len(CLASS_NAMES)
# Up to this many classes, expressions are unrolled to one term per class, which Spark compiles.
# Above it, they use array functions to keep query plans small. Both give the same results.
MAX_UNROLLED_CLASSES = 8

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
NATIVE_TEST = "native_test"

SPLITS = (TRAIN, VALIDATION, TEST, NATIVE_TEST)
BENCHMARK_SPLITS = (TRAIN, VALIDATION, TEST)
EVALUATION_SPLITS = (VALIDATION, TEST, NATIVE_TEST)
TEST_SPLITS = (TEST, NATIVE_TEST)

TEXT_COLUMNS = ("premise", "hypothesis")
PAIR_COLUMNS = ("premise", "hypothesis", "label")

# A corpus is one dataset with its own splits. A checkpoint is a model saved at one step of a
# training run, and an evaluation is that checkpoint applied to one split.
CORPUS_SPLIT_KEY = ("corpus", "split")
CHECKPOINT_KEY = ("run_id", "step")
EVALUATION_KEY = ("run_id", "step", "split")

# Maximum model input length per pair, in words or subword tokens.
LENGTH_BUDGET = 128

SELECT run_id, step, split, n, accuracy, confusion FROM evaluations

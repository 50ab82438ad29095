"""Vectorized kernels that run inside Spark tasks on slices of bounded size.

They import only numpy, pyarrow and each other, and are pickled by value so they ship to executors with the task.
"""

from pyspark import cloudpickle

from factorloom.llm.kernels import (
    binary_codes,
    binomial,
    hashed_ngrams,
    log_bloom,
    ngram_scores,
    parity,
    pre_split,
    ragged,
    text_signals,
    token_automaton,
    words,
)

for _module in (
    binary_codes,
    binomial,
    hashed_ngrams,
    log_bloom,
    ngram_scores,
    parity,
    pre_split,
    ragged,
    text_signals,
    token_automaton,
    words,
):
    cloudpickle.register_pickle_by_value(_module)

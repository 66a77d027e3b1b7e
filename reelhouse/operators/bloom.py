"""A Bloom filter column expression for pre-filtering a large table before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import create_small_dataframe

# Four ids per 64-bit word and four bits per id give a false positive rate of about 0.5%.
IDS_PER_WORD = 4
BITS_PER_ID = 4
# The filter is sent to every executor, so it is capped at 64 MB. More ids only raise the false positive rate.
MAX_WORDS = 1 << 23


def might_contain(ids: DataFrame, column: str) -> Column:
    """Return a non-null predicate for whether a `column` value is in `ids`: few false positives, no false negatives."""
    num_words = min(ids.count() // IDS_PER_WORD + 1, MAX_WORDS)
    digest = F.xxhash64(column)
    word_index = (F.shiftrightunsigned(digest, 6 * BITS_PER_ID) % num_words).cast("int")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({column}), {6 * i}) & 63))"
        for i in range(BITS_PER_ID)
    )
    mask = F.expr(" | ".join(bit_exprs))

    nonzero_words = (
        ids.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset = create_small_dataframe(
        ids.sparkSession, [(words,)], "words array<bigint>"
    ).scalar()
    return F.get(bitset, word_index).bitwiseAND(mask) == mask

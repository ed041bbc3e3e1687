"""Word splitting, tokenization and Arrow UDF helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeload.sources.storage import escape_glob

# A run of characters other than ASCII whitespace. ``bytes.split()`` produces the same words on UTF-8 input.
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split ``text`` into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.size(split_words(text)).cast("bigint")


def shingles(tokens: Sequence[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Iterate over all n-grams of ``size`` consecutive ``tokens``, in order."""
    return zip(*(islice(tokens, offset, None) for offset in range(size)))


def map_texts(
    text: Column, batch_fn: Callable[[list[bytes]], Sequence], data_type: str
) -> Column:
    """Apply ``batch_fn``, which returns one value per text, to batches of full UTF-8 texts. Null counts as empty."""
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            batch_fn([data or b"" for data in texts.to_pylist()]), arrow_type
        )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        text.cast("binary")
    )


def token_ids(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Encode ``text`` as token IDs, for mixing and packing by tokens instead of words. Null yields an empty array.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` package, which must be installed on the executors.
    """
    tokenizer_json = (
        spark.read.text(escape_glob(tokenizer_path), wholetext=True).first().value
    )

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encodings = (
            tokenizer.encode(data.decode(errors="replace"), add_special_tokens=False)
            for data in texts
        )
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    return map_texts(text, encode, "array<int>")

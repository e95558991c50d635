"""Token counts of whole texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterisk.llm.bpe_transducer import batch_tokenizer


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of `text` under the byte-level BPE file `tokenizer`, without begin and end tokens."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(batch_tokenizer(tokenizer).counts(texts.tolist()))

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, text: str = "text") -> DataFrame:
    """`docs` with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    A null text counts as empty: 0 bytes, 0 tokens. Rows are independent, so repeated rows and keys
    keep their own counts, and nothing is shuffled. Columns of `docs` with these names are replaced.
    """
    return (
        docs.withColumn("n_tokens", token_count(F.col(text), tokenizer))
        .withColumn("n_bytes", F.octet_length(F.coalesce(text, F.lit(""))).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )

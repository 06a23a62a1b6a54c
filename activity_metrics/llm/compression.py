"""Zstandard with raw-content dictionaries, as both text classifiers use it."""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_metrics.workspace import written

# ASCII punctuation, digits and white space become spaces; letters are lowered.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def plain_letters(text: str) -> bytes:
    """The text in UTF-8 with ASCII letters lowered and other ASCII as spaces."""
    return text.encode("utf-8", "replace").lower().translate(_LETTERS)


def dictionary_compressor(content: bytes, window: int, strategy: int, min_match: int) -> zstandard.ZstdCompressor:
    """A compressor of windows of up to ``window`` bytes that may copy from ``content``."""
    table = max(10, (len(content) // 4).bit_length())
    parameters = zstandard.ZstdCompressionParameters(
        window_log=max(10, (len(content) + window).bit_length()), hash_log=table, chain_log=table,
        search_log=5, min_match=min_match, target_length=64, strategy=strategy,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def bounded_sample(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all of a smaller one.

    A row stays when the hash of its id falls below its class's share, so the
    same rows give the same sample and no class passes through one task.  The
    sizes of the classes are written first: Spark then knows how short they are
    and doesn't shuffle the rows to join them.
    """
    counts = written(rows.groupBy(class_col).agg(F.count("*").alias("class_rows")), "class-sizes")
    chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(counts, class_col).filter(chance * F.col("class_rows") < per_class)
            .drop("class_rows"))


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds

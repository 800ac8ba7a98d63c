"""Language identification by compression.

Each language has a dictionary of raw text. A text belongs to the language whose dictionary lets zstandard
encode it in the fewest bytes. All texts are encoded once with fast settings; where the two best languages are
close, the text is encoded again with an optimal parse. If the best saves less than the share ``min_margin`` of the
second-best size, as in letter junk and in languages that were not learned, the text is not accepted, though its best
guess is still given (among equals, the language with most training texts).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolens.llm.batches import with_columns_of_texts

UNDETERMINED = "und"
#: A text is encoded in pieces of so many bytes, so that the dictionary keeps its weight in long texts.
PIECE = 4096
#: Stands before each piece of the second encoding: with it, even a few matched bytes show in the size.
FILLER = b"\n" * 300
#: Of held-out texts in a learned language, about 1 in 100 saves less; of texts in a language left out, 9 in 10 do.
MIN_MARGIN = 0.02
_NO_LETTERS = re.compile(rb"[\x00-\x60\x7b-\x7f]+")


class Profile(NamedTuple):
    """A language's dictionary and the number of texts it was chosen from."""

    language: str
    sample: bytes
    texts: int


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", passages: int = 160, passage_chars: int = 600) -> list[Profile]:
    """Dictionaries from a bounded sample: of each language, one passage of each of ``passages`` texts.

    The texts are those whose keys have the smallest hashes, so the choice doesn't depend on row order. Rows
    without a language or text are ignored. Languages with most texts come first.
    """
    known = labelled.where(F.col(language).isNotNull() & (F.length(F.trim(text)) > 0))
    rows = known.select(F.col(language).alias("language"), F.xxhash64(key).alias("place"), F.substring(text, 1, passage_chars).alias("passage"))
    nth = F.row_number().over(Window.partitionBy("language").orderBy("place", "passage"))
    sample: dict[str, list[str]] = {}
    for row in rows.withColumn("nth", nth).where(F.col("nth") <= passages).select("language", "nth", "passage").collect():
        sample.setdefault(row.language, []).append(row.passage)
    counts = {row.language: row["count"] for row in rows.groupBy("language").count().collect()}
    return [Profile(name, _letters("\n".join(sorted(sample[name]))), counts[name]) for name in sorted(sample, key=lambda name: (-counts[name], name))]


def _letters(text: str) -> bytes:
    return _NO_LETTERS.sub(b" ", text.lower().encode())


def _encoders(profiles: list[Profile], **settings) -> list[zstandard.ZstdCompressor]:
    chosen = zstandard.ZstdCompressionParameters(write_content_size=False, write_dict_id=False, **settings)
    found = []
    for profile in profiles:
        raw = zstandard.ZstdCompressionDict(profile.sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(compression_params=chosen)
        found.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=chosen))
    return found


def identify(docs: DataFrame, profiles: list[Profile], text: str = "text", close: float = 0.03, min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` as the struct column ``row``, with lang_pred, score and accepted for each.

    score is the share of bytes saved against the second-best language. A text that is null or has no letter
    is ``und`` with score 0 and not accepted, and so is every text if ``profiles`` is empty. With a single
    language, texts are measured against plain compression. ``close`` is the share of the second-best size
    within which a text is encoded again.
    """

    def order(pieces: list[bytes], encoders: list) -> list[tuple[int, int]]:
        return sorted((sum(len(encoder.compress(piece)) for piece in pieces), i) for i, encoder in enumerate(encoders))

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        known = [*profiles, Profile("", b" " * 8, 0)] if len(profiles) == 1 else profiles
        fast = _encoders(known, window_log=17, chain_log=14, hash_log=15, search_log=1, min_match=5, strategy=zstandard.STRATEGY_FAST)
        strong = _encoders(known, window_log=17, chain_log=17, hash_log=17, search_log=7, min_match=3, target_length=256, strategy=zstandard.STRATEGY_BTULTRA2)

        def judge(text: str) -> tuple[str, float, bool]:
            if not known or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            letters = _letters(text)
            pieces = [letters[i : i + PIECE] for i in range(0, len(letters), PIECE)]
            (best, i), (second, _), *_ = order(pieces, fast)
            if second - best < close * second + 4:
                (best, i), (second, _), *_ = order([FILLER + piece for piece in pieces], strong)
            return known[i].language or profiles[0].language, (second - best) / second, second - best >= min_margin * second

        return lambda texts: [pa.array(column, kind) for column, kind in zip(zip(*map(judge, pc.fill_null(texts, "").to_pylist())), (pa.string(), pa.float64(), pa.bool_()))]

    return with_columns_of_texts(docs, text, prepare, "lang_pred string, score double, accepted boolean")


def language_identification(spark, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds of the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    return found.select("row.doc_id", "lang_pred", "score", "accepted").withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "accepted")

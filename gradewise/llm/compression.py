"""Text classes told apart by how well each class's sample text helps to compress a text.

Every class has a raw-content zstandard dictionary cut from its labelled texts. A text that
resembles a class shares words and phrases with its dictionary, so it compresses to fewer bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Training rows per class at most: for the dictionary, and as many for calibration.
TRAINING_ROWS = 400
# Characters taken from each dictionary row, at a place given by its hash.
SLICE_CHARS = 600
DICTIONARY_BYTES = 110_000
# Texts are compressed in pieces of this many bytes, so that a long text is compared with the
# dictionary all the way through, not with its own beginning.
PIECE_BYTES = 2048
# A match finder that looks at several earlier places, on tables small enough to reset for each piece.
SEARCH = dict(window_log=17, hash_log=15, chain_log=16, search_log=4, min_match=4, target_length=16, strategy=zstandard.STRATEGY_LAZY)
# Texts below SHORT_BYTES give few matches, so they get an exhaustive search.
SHORT_BYTES = 500
SHORT_SEARCH = SEARCH | dict(search_log=6, strategy=zstandard.STRATEGY_BTLAZY2)


def held_out(doc_id) -> F.Column:
    """Whether a row is set aside for measuring: crc32 of its doc_id as text leaves 2 modulo 4."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def training_rows(labelled: DataFrame) -> DataFrame:
    """A bounded, repeatable choice of rows per class: ``doc_id``, ``label``, ``place`` from 1 on.
    Odd places are for the dictionary, even ones for calibration.

    ``labelled`` has ``doc_id`` and ``label``. The first rows of each class by a hash of the doc_id are taken. Only rows whose hash
    is below a bound that lets about three times as many through are ordered, so a class of any size is cheap. The sizes
    have a row per class, and the driver will hold a dictionary for each.
    """
    known = labelled.where("label is not null and doc_id is not null")
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("_size"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = known.join(F.broadcast(sizes), "label").where(place * F.col("_size") <= 6 * TRAINING_ROWS)
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = low.withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= 2 * TRAINING_ROWS).select("doc_id", "label", "place")


def fit_dictionaries(docs: DataFrame, chosen: DataFrame, prepare: Callable[[str], bytes]) -> dict:
    """Each class's dictionary from the chosen rows in odd places, as ``prepare`` writes them.

    At most TRAINING_ROWS slices of SLICE_CHARS characters a class reach the driver. Equal slices count once.
    """
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SLICE_CHARS, F.lit(0)) + 1) + 1
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.where("place % 2 = 1")), "doc_id")
        .select("label", "place", F.substring("text", start.cast("int"), F.lit(SLICE_CHARS)).alias("slice"))
        .where("slice <> ''")
    )
    slices: dict = {}
    for label, _, text in sorted(rows.collect()):
        slices.setdefault(label, {})[prepare(text)] = None
    return {k: b"\n".join(v)[:DICTIONARY_BYTES] for k, v in slices.items()}


class Sizes:
    """Compressed sizes of texts with every class's dictionary, in the sorted order of the classes."""

    def __init__(self, dictionaries: dict):
        self.usual, self.short = [], []
        for label in sorted(dictionaries):
            for made, search in ((self.usual, SEARCH), (self.short, SHORT_SEARCH)):
                params = zstandard.ZstdCompressionParameters(write_content_size=False, **search)
                content = zstandard.ZstdCompressionDict(dictionaries[label], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(compression_params=params)
                made.append(zstandard.ZstdCompressor(dict_data=content, compression_params=params))

    def of(self, text: bytes) -> list[int]:
        """Bytes that the whole text takes with each dictionary."""
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        return [sum(len(c.compress(p)) for p in pieces) for c in (self.usual if len(text) >= SHORT_BYTES else self.short)]


def text_mapper(start: Callable[[], Callable[[str], tuple]], schema: pa.Schema, *carried: str) -> Callable:
    """A function for ``mapInArrow``: the carried columns, then the values computed from each text.

    ``start`` runs once per task and returns the function of a text. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = start()
        for batch in batches:
            made = [values(x.as_py() or "") for x in batch.column("text")]
            columns = list(zip(*made)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in carried] + [pa.array(v, f.type) for v, f in zip(columns, schema)],
                names=[*carried, *schema.names],
            )

    return run

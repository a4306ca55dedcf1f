"""Language of a text: the language whose sample text compresses it best."""

from __future__ import annotations

import re
from collections.abc import Callable
from statistics import quantiles
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.compression import Sizes, fit_dictionaries, held_out, text_mapper, training_rows

UNKNOWN = "und"
# A text is accepted from this share of its language's usual margin on.
LEAST_SHARE = 0.5
# The usual margin of a language without texts to measure it on.
USUAL_MARGIN = 0.2
# Usual margins are at least this, also where most texts of a language are too short to have one.
LEAST_MARGIN = 0.05


class Language(NamedTuple):
    """Sample text of a language, and how much smaller it usually makes its own texts than the next best sample does."""

    dictionary: bytes
    margin: float = USUAL_MARGIN


_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-case words with single spaces: what is left to tell a language by."""
    return _NO_LETTERS.sub(" ", text.lower()).encode()


def _compare(dictionaries: dict[str, bytes]) -> Callable[[str], tuple[str, float]]:
    """A function of a text: its language and how much larger the next best compressed size is, as a share of the best.

    A single language is compared with no sample text at all.
    """
    names = sorted(dictionaries)
    sizes_with = Sizes(dictionaries)
    plain = Sizes({UNKNOWN: b""}) if len(names) == 1 else None

    def compare(text: str) -> tuple[str, float]:
        if not names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        letters = _letters(text)
        sizes = sizes_with.of(letters)
        best, second = sorted(sizes + plain.of(letters) if plain else sizes)[:2]
        return names[sizes.index(min(sizes))], (second - best) / best if min(sizes) == best else 0.0

    return compare


def fit_languages(docs: DataFrame) -> dict[str, Language]:
    """Every ``lang`` with its sample text and usual margin, from documents that are not held out.

    The margin is the lower quartile over texts that are in no sample.
    """
    labelled = docs.where(~held_out("doc_id")).select("doc_id", F.col("lang").alias("label"))
    chosen = training_rows(labelled)
    dictionaries = fit_dictionaries(docs, chosen, _letters)
    rest = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen.where("place % 2 = 0")), "doc_id")
    made = pa.schema([("found", pa.string()), ("margin", pa.float64())])
    compared = rest.select("label", "text").mapInArrow(text_mapper(lambda: _compare(dictionaries), made, "label"), "label string, found string, margin double")
    # At most TRAINING_ROWS rows of two values for each language.
    margins: dict[str, list[float]] = {}
    for name, margin in compared.where("found = label").select("label", "margin").collect():
        margins.setdefault(name, []).append(margin)
    usual = {name: quantiles(found, n=4)[0] for name, found in margins.items() if len(found) > 1}
    return {name: Language(text, max(usual.get(name, USUAL_MARGIN), LEAST_MARGIN)) for name, text in dictionaries.items()}


def identify_languages(docs: DataFrame, languages: dict[str, Language], *carried: str) -> DataFrame:
    """Every row of ``docs`` as its carried columns and ``lang_pred``, ``score``, ``accepted``.

    ``score`` grows from 0 for a tie with the next best language towards 1, relative to the text's compressed size; it is 0.5 at
    LEAST_SHARE of the language's usual margin. ``accepted`` is false below that, as for texts in a language that was not
    learned, and for texts that are null or have no letter, which get ``und`` and score 0. So does every text when no
    language was learned. Equal sizes go to the first language by name. Only ``text`` is looked at.
    """

    def start() -> Callable[[str], tuple]:
        compare = _compare({name: language.dictionary for name, language in languages.items()})

        def decide(text: str) -> tuple[str, float, bool]:
            name, margin = compare(text)
            if name not in languages:
                return UNKNOWN, 0.0, False
            least = LEAST_SHARE * languages[name].margin
            return name, margin / (margin + least), margin >= least

        return decide

    made = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
    rows = docs.select(*carried, *([] if "text" in carried else ["text"])).withColumn("text", F.col("text").cast("string"))
    types = [f"`{name}` {kind}" for name, kind in rows.select(*carried).dtypes]
    return rows.mapInArrow(text_mapper(start, made, *carried), ", ".join([*types, "lang_pred string", "score double", "accepted boolean"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from its own labelled part."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs), "doc_id")
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")

"""Synthetic prose and low-quality text for tests, plus edge cases every operator must handle."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adweave.runtime import small_frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "de": "sch ung ein ich keit ge ver ü ä tz lich ach ber zu au pf ö ß ie heit".split(),
    "fi": "ka ssa lla ki ää yy inen ko ta aa uu va jo ksi pi ty mi nä vu hä".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    kept score fingerprint row node key entry count digest words lines ids tokens prediction rank
    start length offset rule value bin n_words component_id keep_id held_out units segment total
""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences from random syllables, interspersed with short, frequent words."""
    syllables, parts = SYLLABLES[lang], []
    for position in range(num_words):
        word = "".join(
            rng.choices(syllables, k=1 if rng.random() < 0.35 else rng.randint(2, 4))
        )
        separator = (
            ".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " "
        )
        parts.append((word.capitalize() if position % 12 == 0 else word) + separator)
    return "".join(parts).strip()


def junk(rng: random.Random, variant: int) -> str:
    """Generate low-quality text: symbol noise, all caps, a keyword list or repeated words."""
    words = generate_text(rng, 120).split()
    return [
        " ".join(word + rng.choice("#$%&*") * 3 for word in words),
        " ".join([word.upper() + "!!" for word in words[:30]] * 4),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:5] for _ in range(24)),
    ][variant % 4]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    normalized = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and long texts, ties, and duplicate rows and IDs."""
    rng = random.Random(99)
    normal_text = generate_text(rng, 80)
    return [
        (-1, None, "en", "web"),
        (-2, "", None, None),
        (-3, " \t\n\v\f\r ", "en", None),
        (-4, "12 + 34 = 46", None, "web"),
        (-5, "İstanbul ÉTÉ \x00 日本語 😀 x\x1cy", "en", "web"),
        (-6, generate_text(rng, 60_000), "en", "web"),
        (-7, "x" * 200_000, "en", "web"),
        (-8, normal_text, "en", "web"),
        (-8, normal_text, "en", "web"),
        (-8, generate_text(rng, 70), "en", "web"),
        (None, normal_text, "en", "web"),
        (None, generate_text(rng, 90), "en", "web"),
        (None, None, None, None),
        (2**63 - 1, "word", "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from rows of at least (doc_id, text), adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        small_frame(spark, padded_rows, DOCUMENTS_SCHEMA)
    ).repartition(partitions)

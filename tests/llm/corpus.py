"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re

from doorward.sources.literals import create_literal_df

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that collide with the operators' own columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "size",
    "count",
    "rank",
    "position",
    "shard",
    "score",
    "vector",
    "first",
    "copy",
    "draw",
)

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "wh", "ly", "ed", "st", "ea"],
    "de": ["sch", "ung", "ein", "keit", "ü", "ß", "pf", "ge", "ver", "tz"],
    "el": ["το", "και", "μα", "λη", "πο", "σις", "νε", "ρα", "ου", "θε"],
}


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(rng, n_words, lang="en", per_line=40):
    """Generate synthetic words, grouped into sentences and lines."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    step = per_line // 10
    return "\n".join(
        " ".join(sentences[start : start + step])
        for start in range(0, len(sentences), step)
    )


def make_edge_case_rows():
    """Return `(doc_id, text, lang, source)` rows with nulls in every column, ties, duplicates, and empty and huge texts."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    shared_text = generate_text(rng, 50)
    return [
        (9001, None, "en", "web"),
        (9002, None, None, None),
        (9003, "", "en", "web"),
        (9004, " \t\r\n\x0b\x0c ", "en", "web"),
        (9005, "One", "en", None),
        (9006, "one", None, "web"),
        (9007, "12 34 !? \x00   😀", "en", "web"),
        (9008, "É▁x  é　漢字 <s> <|endoftext|>\n\n", "", ""),
        (9009, duplicate_text, "en", "web"),
        (9009, duplicate_text, "en", "web"),
        (9010, generate_text(rng, 40), "en", "web"),
        (9010, generate_text(rng, 30), "en", None),
        (9011, shared_text, "en", "web"),
        (None, shared_text, "en", "web"),
        (None, generate_text(rng, 30), None, "web"),
        (9012, generate_text(rng, 170_000, per_line=2000), "en", "web"),
        (9013, "x" * 30_000, "en", "web"),
        (2**63 - 1, generate_text(rng, 30), "en", "web"),
        (-(2**63), generate_text(rng, 30), "en", "web"),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from `(doc_id, text[, lang, source])` rows, adding `n_chars` and `COLLIDING_COLUMNS`."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    df = create_literal_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    colliding_exprs = (f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS)
    return df.selectExpr(
        "*", "bigint(length(text)) AS n_chars", *colliding_exprs
    ).repartition(partitions)


def sort_tuples(rows):
    """Return rows as tuples, sorted in the same order as `tests.support.collect_tuples`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_preserves_columns(result_df, source_df):
    assert result_df.columns[: len(source_df.columns)] == source_df.columns
    assert {row[0] for row in result_df.select("key").distinct().collect()} <= {"mine"}

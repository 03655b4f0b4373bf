"""Small test corpora. All text is synthetic, including the toxic and malformed samples."""

import random

DOCS_SCHEMA = "doc_id long, text string, source string"

# Names of the operators' intermediate and output columns, plus a dotted name that looks like a nested field.
CONFLICTING_COLUMN_NAMES = (
    "row score features prediction probability label fold digest content key id_hash rank lane draw range block "
    "turn offset count node other path size sketch host wrapper ids n_tokens piece_ids fingerprint selected row.text"
).split()

INSULTS = ("nincompoop", "blockhead", "dunderpate", "ninnyhammer")


def make_vocabulary(seed: int = 0, size: int = 800) -> list[str]:
    rng = random.Random(seed)
    syllables = "ta ke mi ro su la ne vi po da é ñu ßa the ing".split()
    return sorted(
        {"".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(size)}
    )


WORDS = make_vocabulary()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words))


def replace_random_words(
    rng: random.Random,
    text: str,
    n_edits: int,
    vocabulary: tuple[str, ...] | list[str] = WORDS,
) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with words sampled from ``vocabulary``."""
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(vocabulary)
    return " ".join(words)


LONG_TEXT = random_text(random.Random(1), 120_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n \x0b\x0c",
    "a",
    "  two  spaces\n\nand lines    it's 12345 !!",
    "nul\x00inside, emoji 😀, rare ࿿\U00013000 and 漢字かな交じり文",
    "x" * 3000,
    "ab" * 700 + " " * 70 + "=" * 90,
    LONG_TEXT,
]

# Covers nulls in every column, a fully duplicated row, duplicate normalized text and a duplicate ID with different text.
EDGE_CASE_ROWS = [
    *((doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (20, "a row that comes twice, word for word", None),
    (20, "a row that comes twice, word for word", None),
    (21, "a row that  comes twice,\nword for word", "books"),
    (22, "one id with this text", "books"),
    (22, "the same id with quite another text", "books"),
    (None, "a text without an id", "books"),
    (None, None, None),
    (-(2**63), "the lowest id", "web"),
    (2**63 - 1, "the highest id", "web"),
]


def make_toxic_corpus(n_docs: int = 400) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, label) rows in which every sixth document contains insults and is labelled toxic."""
    rng, rows = random.Random(2), []
    for doc_id in range(n_docs):
        text = random_text(rng, rng.randint(30, 200))
        is_toxic = int(doc_id % 6 == 0)
        rows.append(
            (
                doc_id,
                replace_random_words(rng, text, 4, INSULTS) if is_toxic else text,
                is_toxic,
            )
        )
    return rows

"""Made-up documents for the tests: prose, copies, near copies, junk and gaps."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, node string"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    syllables = ["ba", "ner", "tol", "i", "sha", "qu", "ém", "ort", "lin", "da"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def rows() -> list[tuple]:
    """Documents with repeated rows, null ids and texts, ties, and columns named like internal ones."""
    near = prose(1).split()
    near[60] = "changed"
    texts = [
        (1, prose(1)), (2, prose(1)), (3, " ".join(near)), (4, prose(2)), (5, prose(3)), (5, prose(3)), (5, prose(4)),
        (6, ""), (7, None), (8, "two words"), (9, "Two, words!"), (None, prose(5)), (None, None), (10, "x" * 50_000),
        (11, "word " * 20_000), (12, prose(6) + "\n" + prose(6)),
    ]
    return [(i, t, "en", None if i == 4 else f"s{(i or 0) % 3}", len(t or ""), 1, "n") for i, t in texts]

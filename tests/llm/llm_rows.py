"""Small made-up documents, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, row long"


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    """Words invented for the test."""
    rnd = random.Random(seed)
    return " ".join(f"{'aeiou'[w % 5]}{w:x}n" for w in (rnd.randrange(vocabulary) for _ in range(n)))


def edited(text: str, every: int) -> str:
    words = text.split()
    return " ".join(w if (i + 1) % every else "changed" for i, w in enumerate(words))


def make_rows() -> list[tuple]:
    base = [prose(i, 60 + 17 * i) for i in range(12)]
    texts = [
        *base, base[3].upper(), base[3], base[3] + " ", edited(base[5], 70), edited(base[5], 61), edited(base[7], 40),
        "x " + base[8] + " y", base[2] + "\n" + base[9], base[9] + "\r\n" + base[2], None, "", "  \n\t ", "one two", "One  TWO",
        "é 日本 😀 " * 30, "a" * 3000, prose(99, 9000), "line one\nline one\n\nline one",
    ]
    rows = [(i * 7 % 101, t, ["en", None, "de"][i % 3], ["s1", "s0", None, "hot"][i % 4], 1, True, 5) for i, t in enumerate(texts)]
    return [*rows, rows[0]]  # one row twice, with columns that clash with the operators' own

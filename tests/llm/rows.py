"""Small documents the tests build, odd ones among them."""

import random

LONG_LINE = "this line is long enough to count as a repeated line of the corpus"
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, epoch int"


def documents(n: int = 60, seed: int = 5) -> list[tuple]:
    """Texts with shared lines, exact and near copies, nulls, empty and long texts.

    The last two columns carry names that operators use for their own results.
    """
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7))) for _ in range(150)]
    texts: list = [None, "", " \n\t ", "one", "Two words", LONG_LINE.upper(), "x" * 400, "ab" * 300]
    while len(texts) < n - 8:
        words = draw.choices(vocabulary, k=draw.randint(5, 120))
        kind = draw.random()
        if kind < 0.25 and len(texts) > 12:
            words = (texts[draw.randrange(12, len(texts))] or "").split(" ")
            if kind < 0.15:
                words[len(words) // 2] = "changed"
        text = " ".join(words)
        texts.append(f"{text}\n  {LONG_LINE} \n{text[:90]}" if draw.random() < 0.3 else text)
    texts += [" ".join(draw.choices(vocabulary, k=5000))] * 2
    texts += [texts[20]] * 6
    return [(i * 3, t, draw.choice(["en", "de", None, "xx"]), draw.choice(["src0", "src1", None]), 1, 2)
            for i, t in enumerate(texts)]


def words(text) -> list[bytes]:
    """A text's words with A-Z lower-cased."""
    return (text or "").encode().lower().split()

"""Small corpora with odd rows, made up for the tests."""

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def passage(seed: int, length: int) -> str:
    """Words in an order that depends on ``seed`` and hardly repeats."""
    out, state = [], seed * 7919 + 13
    for _ in range(length):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(state >> 16) % len(WORDS)] + str((state >> 8) % 50))
    return " ".join(out)


def documents(spark, texts, **more):
    """A table (doc_id, text) with ids from 0, and constant columns ``more``."""
    rows = [(k, t, *more.values()) for k, t in enumerate(texts)]
    kinds = ", ".join(["doc_id bigint", "text string", *(f"`{c}` string" for c in more)])
    return spark.createDataFrame(rows, kinds)


ODD_TEXTS = [None, "", " ", "\n\n", "word", "Ünïcödé — 漢字\r\n\ttab", "a  b   c\n \n d", "x" * 30_000,
             passage(1, 4000), "<|im_end|> <|endoftext|>", "same", "same"]

"""Small tables of texts, made up for the tests, with the odd rows every operator must bear."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def passage(seed: int, words: int) -> str:
    generator = random.Random(seed)
    return " ".join("".join(generator.choices("abcdefghilmnorstuv", k=generator.randint(2, 8))) for _ in range(words))


def texts() -> list[str | None]:
    """Copies, near copies, shared and inner repeats, and texts without much in them."""
    base, shared = passage(1, 120), passage(2, 60)
    near = base.split()
    near[50] = "changed"
    long = passage(3, 9000)
    return [
        base, base, " ".join(near), base.upper(), f"{passage(4, 40)} {shared} {passage(5, 40)}",
        f"{passage(6, 30)} {shared}", f"{shared[:250]} {shared[:250]}", "a" * 900, "ab" * 300, long, long[5000:],
        None, "", " \n\t ", "one", "one two three", "one two three four five", "one two three four five six",
        "É une âme, ça va où ? ü ß ñ 漢字 \U0001f600", "!!! ??? 123", passage(7, 250),
    ]


def documents(spark, rows: int | None = None):
    """``size`` clashes with a column that an operator adds; ids and sources may be null or repeat."""
    made = [
        (None if i == 4 else i * 3, text, None if i % 5 == 4 else "en", None if i % 4 == 3 else f"s{i % 3}", 1, "x")
        for i, text in enumerate(texts())
    ]
    made.append(made[0])
    return spark.createDataFrame(made[:rows] if rows is not None else made, COLUMNS)

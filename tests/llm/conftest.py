import os

import pytest


#: Texts that are made up to be odd: no words, white space alone, long runs, other scripts.
ODD_TEXTS = [None, "", " ", "\t\n \r", "a", "a  b   c", "x" * 3000, "word " * 500, "日本語のテキスト 😀😀", " lead and trail ", "A b c", "▁ ▁▁x", "<s> </s> <|endoftext|>", "the end of the day", "the end of the day"]


@pytest.fixture(scope="session")
def llm_spark(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark


@pytest.fixture(scope="session")
def odd_docs(llm_spark):
    """Odd texts, and columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 4 == 0 else "en", "s", 1, "clash") for i, t in enumerate(ODD_TEXTS)]
    return llm_spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int, kept string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

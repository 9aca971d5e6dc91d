"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "1234 5678 !!!",
    "it's THEY'RE we've 'll ''s\n\n\n  indented\ttab \n",
    "no\xa0break line\x85next\x1cfile　wide​zero",
    "İSTANBUL Straße ǅ ﬁne é ΣΊΣΥΦΟΣ",
    "暫定枠は𝔘です。😀👩‍👩‍👧 \U0010ffff�\x00",
    "<s></s><unk><|endoftext|> ▁▁marks▁",
    "a b c a b c a b c\na b c a b c a b c\n.\n.\n",
    "-" * 5000,
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 120, letters: str = "aeioutnsrhld") -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words))
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def create_documents_df(spark, texts, sources=("web",), lang="en"):
    """Create a documents DataFrame with sequential IDs from 0 and sources assigned round-robin."""
    return create_df(
        spark,
        [(i, text, lang, sources[i % len(sources)]) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )

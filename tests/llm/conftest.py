import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


#: Made-up texts with the shapes that trip text code.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "One two", "  two  spaces  ", "tab\tand\r\nline", "no break", "é à ü", "漢字かな",
    "😀 emoji 😀😀", "a<|endoftext|>b <|endoftext|> c", "don't we'll I'M", "1234567 8 90", "x" * 3000, "word " * 900,
    "\x85 \x1c odd   spaces", "same text", "same text",
]

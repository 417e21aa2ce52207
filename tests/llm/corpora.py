"""Small test corpora. All text is synthetic, and some is deliberately malformed."""

import os
import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from tokenizers import Tokenizer

from tests.support import collect_rows
from tidewheel.session import create_literal_table

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "It's  they'll 'Tis, I'm.\n\nNew   line \n x,'s y",
    "no\u00a0break\u2003 em\u3000\u3000 wide\u0085 next\x1c \x1f  sep\u180e  x",
    "Çà et là, é. ΟΔΟΣ; Привет! İ ẞ e\u0301, \u0301 ﬁ",
    "日本語のテキスト。한국어 😀👩‍💻 ٣٤٥ ½ 1,234.50",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>\n<|endoftext",
    "nul\x00 \ufeff \ufffd \U0010ffff !?,.;: ...",
    "x" * 3000 + " " + "ab" * 700 + " " * 600,
    "the same text twice",
    "the same text twice",
]
# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "key",
        "id",
        "hash",
        "row_hash",
        "count",
        "size",
        "copies",
        "kept",
        "group",
        "node",
        "slice",
        "col",
    ),
    *(
        "score",
        "spans",
        "lang_pred",
        "n_tokens",
        "token_ids",
        "decoded_text",
        "fingerprint",
        "target",
        "shard",
    ),
    *(
        "host",
        "path",
        "rule",
        "verdict",
        "vector",
        "dims",
        "doc",
        "plan",
        "page",
        "a.b",
        "c `d`",
    ),
]


def documents(spark, texts):
    """Create a DataFrame with one document per text and ids starting at 0."""
    return create_literal_table(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def with_conflicting_columns(df):
    column_exprs = [
        f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.selectExpr("*", *column_exprs)


def collect_by_id(df, column, key="doc_id"):
    """Collect the values of ``column``, sorted by ``key``."""
    return [row[column] for row in sorted(collect_rows(df), key=lambda row: row[key])]


def words_of(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def generate_words(seed, n_words, vocabulary=5000):
    """Generate numbered words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))

"""Detect credentials in text using fixed patterns, plus a conditional random field (CRF) for those they miss.

The tagger assigns each token a BIO label (beginning, inside or outside of a secret). Its features are the token
shape, the surrounding words and the file type. Scanning takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyway.llm.examples import Example, ExampleSpec, generate_synthetic_examples
from tallyway.llm.frames import scan_texts, broadcast_object, text_or_empty
from tallyway.llm.kernels import secret_tokens
from tallyway.llm.kernels.chain import LinearChainCRF
from tallyway.operators.projection import with_computed

PATTERN_KINDS = tuple(secret_tokens.PATTERNS)

# Format templates for credentials and hard negatives. All values are randomly generated.
_VENDOR_TOKEN_FORMATS = (
    "ghp_{mixed 36}",
    "glpat-{mixed 20}",
    "sk-{mixed 32-48}",
    "sk_live_{mixed 24}",
    "xoxb-{digit 11}-{digit 12}-{mixed 24}",
    "AIza{urlsafe 35}",
    "eyJ{mixed 17-33}.eyJ{mixed 24-60}.{urlsafe 43}",
)
_RANDOM_TOKEN_FORMATS = (
    "{mixed 12-40}",
    "{base64 22}==",
    "{base64 40}",
    "{urlsafe 20-43}",
    "{HEX 24-40}",
    "{code 14-32}",
)
_PASSWORD_FORMATS = (
    "{upper 1}{lower 4-7}{digit 2-4}{lower 1-3}",
    "{lower 3-6}{digit 1}{mixed 5-8}",
)
_NON_SECRET_FORMATS = (
    "{digit 1-19}",
    "v{digit 1}.{digit 1-2}.{digit 1-2}",
    "20{digit 2}-0{digit 1}-1{digit 1}T1{digit 1}:00:00Z",
    "{digit 1-3}.{digit 1-3}.{digit 1-3}.{digit 1-3}",
    "{lower 2-8}.{digit 2}@{lower 4}{digit 1}.example.com",
    "+1 ({digit 3}) 555-{digit 4}",
    "{hex 8}-{hex 4}-{hex 4}-{hex 4}-{hex 12}",
    "{lower 3}{upper 1}{lower 3-7}{upper 1}{lower 3-7}",
    "{upper 3-8}_{upper 3-8}",
    "{upper 8-24}",
    "{lower 8-26}",
    "{lower 3-6}{digit 1-3}",
    "https://example.com/{lower 4-8}/{lower 3-8}-{digit 2-4}.html",
)
_PLACEHOLDERS = (
    "None",
    "required",
    "missing",
    "********",
    "<your key>",
    "${{upper 3-8}}",
    "{lower 3-9}",
)
_NEUTRAL_CONTEXTS = (
    "@@",
    "@@",
    '"@@"',
    "(@@)",
    "@@,",
    "@@.",
    "{lower 3-8} = @@",
    "{lower 3-8}: @@",
)
_SECRET_CONTEXTS = (
    "Authorization: Bearer @@",
    "Authorization: Basic @@",
    "the password is @@",
    "my passphrase is @@.",
    "use the secret @@",
    "with the access token @@",
    "pwd=@@;",
    "--password @@",
    "postgres://{lower 4-6}:@@@db.example.com",
    "export PRIVATE_KEY=@@",
    "SECRET_ACCESS_KEY=@@",
    '"auth": "@@",',
    "credentials: '@@'",
    "X-Api-Key: @@",
    "<password>@@</password>",
    'token = "@@"',
)
_NON_SECRET_CONTEXTS = (
    "commit @@",
    "checksum: @@",
    "sha256 @@",
    "request id @@",
    'etag = "@@"',
    "https://example.com/watch?v=@@",
)
EXAMPLE_SPECS = (
    ExampleSpec(
        _VENDOR_TOKEN_FORMATS,
        _NEUTRAL_CONTEXTS + _SECRET_CONTEXTS,
        wanted=True,
        weight=3,
    ),
    ExampleSpec(
        _RANDOM_TOKEN_FORMATS + _PASSWORD_FORMATS,
        _SECRET_CONTEXTS,
        wanted=True,
        weight=4,
    ),
    ExampleSpec(_RANDOM_TOKEN_FORMATS, _NON_SECRET_CONTEXTS, wanted=False, weight=2),
    ExampleSpec(_NON_SECRET_FORMATS, _NEUTRAL_CONTEXTS, wanted=False, weight=3),
    ExampleSpec(_PLACEHOLDERS, _SECRET_CONTEXTS, wanted=False, weight=2),
)


def generate_secret_examples(
    documents: DataFrame, count: int = 2_000, text: str = "text"
) -> list[Example]:
    """Generate ``count`` short corpus excerpts injected with synthetic secrets and hard negatives."""
    return generate_synthetic_examples(documents, EXAMPLE_SPECS, count, text)


def fit_secret_tagger(examples: Sequence[Example]) -> LinearChainCRF:
    """Train the tagger. The model size is fixed at about 7 MB, regardless of the training data."""
    if not examples:
        raise ValueError("the tagger needs examples to learn from")
    byte_spans = [
        [tuple(len(text[:offset].encode()) for offset in span) for span in spans]
        for text, spans in examples
    ]
    return secret_tokens.fit_tagger(
        [example.text.encode() for example in examples], byte_spans
    )


def find_secrets(
    documents: DataFrame, tagger: LinearChainCRF, text: str = "text"
) -> DataFrame:
    """Add ``secrets``: structs of ``kind``, ``start`` and ``end`` in code points, sorted by start and then kind.

    The kinds ``assign`` (a keyword with a value of 12 or more characters), ``access`` (a cloud access key)
    and ``hex`` (16 or more hexadecimal digits) are the leftmost full matches of fixed patterns; matches of
    different kinds may overlap. ``tagged`` marks tagger spans of eight or more bytes not covered by those
    matches. Null or empty text yields an empty array, and each row's result depends only on its own text.
    """
    model = broadcast_object(documents.sparkSession, tagger)
    spans_schema = "array<struct<kind: string, start: int, end: int>>"
    secret_spans = scan_texts(
        text_or_empty(text),
        lambda texts: secret_tokens.scan(texts, model.value),
        spans_schema,
    )
    return with_computed(documents, "secrets", secret_spans)

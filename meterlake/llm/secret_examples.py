"""Synthetic labelled findings to bootstrap the secret classifier when no reviewed findings exist.

Values are generated from hashes to resemble real secrets or known false positives. Supplement or
replace these rows with reviewed findings as soon as any are available.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm.secret_scan import DICTIONARY
from meterlake.sources.catalog import sql_string


def _random_choice_sql(options: list[str], salt: str) -> str:
    options_sql = ", ".join(map(sql_string, options))
    return f"array({options_sql})[int(pmod(xxhash64(id, {sql_string(salt)}), {len(options)}))]"


def _random_length_sql(low: int, high: int) -> str:
    return f"({low} + int(pmod(xxhash64(id, 'length'), {high - low + 1})))"


# Context strings placed before and after a value.
_SECRET_ASSIGNMENT_PREFIXES = [
    "password=",
    "PASSWORD = ",
    'token = "',
    '"secret": "',
    "db://app:",
    "pwd:",
    "<key>",
    "--pass ",
]
_SECRET_PREFIXES = [
    *_SECRET_ASSIGNMENT_PREFIXES,
    "api_key: ",
    "Bearer ",
    "and my password: ",
    "'pass' => '",
]
_EXAMPLE_PREFIXES = [f"for example, {prefix}" for prefix in _SECRET_PREFIXES]
_DIGEST_PREFIXES = [
    "sha256: ",
    "commit ",
    "checksum=",
    '"id": "',
    "etag: ",
    "md5 = '",
    "revision ",
]
_PROSE_PREFIXES = ["", "and then ", "see the ", "it was. ", "for "]
_SECRET_PHRASE_PREFIXES = [
    "and here is the key: ",
    "it is no secret: ",
    "if you forget your password: ",
]
_FIELD_PREFIXES = [
    "name: ",
    "Note: ",
    "title=",
    'class="',
    "date: ",
    "mode = ",
    "contact:",
    "at 10:",
]
_URL_PREFIXES = [
    "see https://example.",
    "(www.",
    "http://docs.",
    "at https://example.org/view?v=",
    "on site.",
]
_SUFFIXES = [
    "",
    "\n",
    '",',
    ".",
    ";",
    " and then some",
    ", as we said",
    " # changed",
    "</a>",
    "@host/db",
]

# SQL value expressions over the random columns ``hex``, ``mixed``, ``base64``, ``digits`` and ``word1`` to ``word3``.
_HEX = f"left(IF(id % 5 = 0, upper(hex), hex), {_random_length_sql(12, 64)})"
_RANDOM_TOKEN = f"left(mixed, {_random_length_sql(20, 48)})"
_PROVIDER_TOKENS = [
    "'AKIA' || upper(left(mixed, 16))",
    "'AKIA' || upper(left(hex, 16))",
    f"{_random_choice_sql(['ghp_', 'glpat-', 'sk-', 'sk_live_', 'AIza'], 'issuer')} || left(mixed, {_random_length_sql(20, 48)})",
    f"{_random_choice_sql(['ghp_', 'sk-', 'sk_live_'], 'issuer')} || left(hex, {_random_length_sql(24, 48)})",
    "'xoxb-' || left(digits, 12) || '-' || left(mixed, 24)",
    "'eyJ' || left(mixed, 33) || '.eyJ' || right(mixed, 60) || '.' || left(base64, 43)",
    "'-----BEGIN PRIVATE KEY-----' || base64 || base64",
]
_PASSWORDS = [
    _HEX,
    _HEX,
    _RANDOM_TOKEN,
    "left(base64, 40)",
    f"left(mixed, {_random_length_sql(8, 16)})",
    f"left(mixed, {_random_length_sql(2, 6)}) || left(digits, 1) || right(mixed, 1)",
    f"translate(left(mixed, {_random_length_sql(8, 20)}), 'aeiouAEIOU', '!#$%&(*;?@')",
    "lower(left(regexp_replace(mixed, '[0-9]', ''), 6)) || left(digits, 3)",
    "initcap(left(mixed, 6)) || '!' || left(digits, 2)",
]
# Random letters with a vowel frequency similar to natural language.
_LETTERS = "translate(lower(mixed), '0123456789jqxz', 'aeiouaeiouetao')"
_PASSPHRASE = f"left({_LETTERS}, {_random_length_sql(12, 36)})"
_WORD = f"left({_LETTERS}, {_random_length_sql(1, 11)})"
_IDENTIFIERS = [
    "word1 || initcap(word2) || initcap(word3)",
    "word1 || '_' || word2 || '_v' || left(digits, 1)",
    "upper(word1 || '_' || word2 || '_' || word3)",
    "'your-' || word1 || '-here'",
    "'${' || upper(word1 || '_' || word2) || '}'",
    f"repeat({_random_choice_sql(['x', 'X', '0'], 'filler')}, {_random_length_sql(6, 32)})",
    "word1 || '.' || word2",
    "word1 || word2",
    "word1",
    "initcap(word1)",
    "left(word1, 2) || '.' || word2 || '('",
]
_UUID = (
    "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})(.{12})', '$1-$2-$3-$4-$5')"
)
_NON_SECRET_VALUES = [
    _HEX,
    _UUID,
    f"left(digits, {_random_length_sql(6, 20)})",
    "'2024-' || left(digits, 2) || '-' || right(digits, 2)",
    "word1 || '/' || word2 || '/' || left(digits, 4) || '/' || word3",
    f"lower(left(regexp_replace(mixed, '[0-9]', 'e'), {_random_length_sql(6, 18)}))",
    "initcap(reverse(word1 || word2)) || left(digits, 2)",
    f"left(digits, {_random_length_sql(1, 5)})",
    f"left(mixed, {_random_length_sql(1, 8)})",
    _WORD,
]
_URL_FRAGMENTS = [
    f"'com/' || word1 || '/d/' || {_RANDOM_TOKEN} || '/' || word2",
    f"'org/' || left(digits, 4) || '/' || {_WORD} || '-' || {_PASSPHRASE}",
    f"left(mixed, {_random_length_sql(8, 44)})",
    _UUID,
]

_PATHS = [
    "",
    "web",
    "crawl/2024",
    "src/main.py",
    "config/prod.env",
    "deploy/settings.yml",
]
_EXAMPLE_PATHS = ["tests/fixtures/login.py", "docs/setup.md", "examples/client.js"]

# Each template is (label, value expressions, prefixes, paths).
_FINDING_TEMPLATES = [
    (
        1,
        _PROVIDER_TOKENS,
        _SECRET_PREFIXES + _PROSE_PREFIXES + _PROSE_PREFIXES + _FIELD_PREFIXES,
        _PATHS + _EXAMPLE_PATHS,
    ),
    (1, _PASSWORDS, _SECRET_PREFIXES, _PATHS + _EXAMPLE_PATHS[:1]),
    (1, [_RANDOM_TOKEN, _UUID, _HEX], _SECRET_PREFIXES + _EXAMPLE_PREFIXES, _PATHS),
    (1, [_RANDOM_TOKEN], _PROSE_PREFIXES, _PATHS),
    (1, [_PASSPHRASE], _SECRET_ASSIGNMENT_PREFIXES, _PATHS),
    (1, _PASSWORDS[4:], _SECRET_PREFIXES + ["https://example.org/a?token="], _PATHS),
    (0, _URL_FRAGMENTS, _URL_PREFIXES, _PATHS + _EXAMPLE_PATHS),
    (0, [_WORD, "word1"], _SECRET_PHRASE_PREFIXES, _PATHS + _EXAMPLE_PATHS),
    (
        0,
        _IDENTIFIERS,
        _SECRET_PREFIXES + _PROSE_PREFIXES + _FIELD_PREFIXES,
        _PATHS + _EXAMPLE_PATHS,
    ),
    (0, _NON_SECRET_VALUES, _PROSE_PREFIXES + _FIELD_PREFIXES, _PATHS + _EXAMPLE_PATHS),
    (
        0,
        [_HEX, _UUID, _RANDOM_TOKEN, "left(base64, 44)"],
        _DIGEST_PREFIXES,
        _PATHS + _EXAMPLE_PATHS,
    ),
    (0, _PASSWORDS, _EXAMPLE_PREFIXES, _EXAMPLE_PATHS),
]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6_000, first_id: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``candidate``, ``before``, ``after``, ``path`` and ``label``; half are secrets."""
    ids_df = spark.range(first_id, first_id + count, numPartitions=4)
    random_df = ids_df.selectExpr("id", "sha2(string(id), 512) AS hex").selectExpr(
        "*",
        "regexp_replace(base64(unhex(hex)), '[=\\\\s]', '') AS base64",
        "regexp_replace(base64(unhex(hex)), '[^A-Za-z0-9]', '') AS mixed",
        "regexp_replace(hex, '[a-f]', '') AS digits",
        *(
            f"{_random_choice_sql(DICTIONARY, f'word{n}')} AS word{n}"
            for n in (1, 2, 3)
        ),
    )
    when_clauses = [
        f"WHEN {idx} THEN named_struct("
        f"'candidate', elt(1 + int(pmod(xxhash64(id, 'value'), {len(values)})), {', '.join(values)}), "
        f"'before', {_random_choice_sql(prefixes, 'before')}, 'after', {_random_choice_sql(_SUFFIXES, 'after')}, "
        f"'path', {_random_choice_sql(paths, 'path')}, 'label', {label})"
        for idx, (label, values, prefixes, paths) in enumerate(_FINDING_TEMPLATES)
    ]
    return random_df.selectExpr(
        f"inline(array(CASE id % {len(_FINDING_TEMPLATES)} {' '.join(when_clauses)} END))"
    )

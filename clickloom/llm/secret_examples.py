"""Synthetic labeled findings to bootstrap the secret scanner until a team has its own reviewed findings.

Every value is generated from a hash of its row number; none is a real credential. Each finding combines a value kind
with a name category in one of several syntaxes, and is labeled as an analyst would classify that combination.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    expr,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from clickloom.functions.columns import prevent_inlining

SYNTHETIC_FINDING_COUNT = 8_000

# Variable and field names, grouped by the kind of value they imply.
_NAMES = {
    "password": """
        password passwd DB_PASSWORD adminPassword mail_pass PWD passphrase client_secret SECRET_PROD password2
    """,
    "token": "token TOKEN api_key API_KEY apiKey access_token Bearer PAYMENT_KEY_LIVE aws_secret_access_key auth key",
    "identifier": """
        commit revision sha256 checksum md5 integrity request_id uuid ETag number public_key fingerprint cache_key
        token_id password_hash PASSWORD_FILE secretName password_hint
    """,
    "neutral": "name title class import see value version author contact host",
}
# Pairs of (name-value separator, closing delimiter). Quoted syntaxes come first and prose syntaxes last.
_SYNTAXES = (
    (' = "', '"'),
    ("='", "' "),
    ('": "', '",\n'),
    (": `", "`"),
    ("=", "\n"),
    ("=", "&"),
    (" =\t", " "),
    (">", "</"),
    (": ", "\n"),
    (" is ", ". "),
    (" ", " "),
)
_PROSE_SYNTAXES = (": ", " is ", " ")
# The scanner only matches values with spaces when quoted, and does not match short values after a bare space.
_USABLE_SYNTAX_COUNTS = {
    "passphrase": 4,
    "message": 4,
    "strong_password": 10,
    "weak_password": 10,
}
# The name categories in which each value kind is a secret. Provider-issued formats are secrets in any context.
_SECRET_CONTEXTS = {
    "issued": ("password", "token", "identifier", "neutral", "prose"),
    "random": ("password", "token"),
    "strong_password": ("password", "token"),
    "weak_password": ("password", "token"),
    "passphrase": ("password",),
    "word": ("password",),
    "number": ("password",),
}
# These kinds are dummy values in tests and docs. A plain word is also not a secret if it could be part of a sentence.
_DUMMY_VALUE_KINDS = ("weak_password", "passphrase", "word", "number")

_PATHS = (
    "",
    "crawl",
    "forum/thread",
    "src/app/client.py",
    "deploy/.env",
    "config/prod.yaml",
    "notes.txt",
)
_SAMPLE_PATHS = (
    "tests/fixtures/login.json",
    "docs/examples/setup.md",
    "package-lock.json",
)
_PLACEHOLDERS = (
    "your_api_key_here",
    "YOUR-ACCESS-TOKEN",
    "changeme",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "********",
    "${SECRET_NAME}",
    "<insert-token>",
    "os.environ.get",
    "0000000000000000",
    "example-password",
    "[SECRET]",
    "required",
    "undefined",
)
_REFERENCES = (
    "$DB_PASSWORD",
    "${token}",
    "$(cat",
    "{{vault.key}}",
    "%(password)s",
    "getenv(",
    "read_secret()",
    "config[",
    "self.password",
    "process.env.API_KEY",
    "request.form[",
    "settings.SECRET_KEY2",
    "/etc/ssl/server.key",
    "./keys/id1",
)
_MESSAGES = (
    "Enter your password",
    "The password is incorrect.",
    "Forgot it?",
    "Must have 8 or more characters",
    "Not set",
    "your password here",
    "Invalid or expired token",
    "Passwort vergessen",
)
_NAME_PARTS = (
    "user",
    "Account",
    "request",
    "Handler",
    "default",
    "Config",
    "session",
    "Manager",
    "data",
    "Service",
)
_SYLLABLES = "an be con de ee er for ing ka ll lu ment o pre sch th tion tte vi".split()
_SYLLABLES_PER_ROW = 32


def generate_synthetic_findings(
    spark: SparkSession, count: int = SYNTHETIC_FINDING_COUNT
) -> DataFrame:
    """Generate findings with a `value`, its `before` and `after` context, a `path` and an `is_secret` label."""
    value_cols = _build_value_columns()
    name_cols = {
        kind: _random_choice("name", *names.split()) for kind, names in _NAMES.items()
    } | {"prose": _word("name", 3)}
    seed_df = _generate_seed_rows(spark, count).withColumns(
        {
            "kind": _random_choice("kind", *value_cols),
            "name": _random_choice("context", *name_cols),
            "in_sample": _random_int("place", 5) == 0,
        }
    )
    syntax_count = _select_by_key(
        "kind",
        {
            kind: lit(_USABLE_SYNTAX_COUNTS.get(kind, len(_SYNTAXES)))
            for kind in value_cols
        },
    )
    separator, terminator = (
        get(lit(list(delimiters)), _random_int("syntax", syntax_count))
        for delimiters in zip(*_SYNTAXES)
    )
    secret_pairs = [
        f"{kind} {context}"
        for kind, contexts in _SECRET_CONTEXTS.items()
        for context in contexts
    ]
    is_secret = concat_ws(" ", "kind", "name").isin(secret_pairs) & ~(
        col("in_sample") & col("kind").isin(*_DUMMY_VALUE_KINDS)
    )
    is_secret &= ~((col("kind") == "word") & separator.isin(*_PROSE_SYNTAXES))
    return seed_df.select(
        _select_by_key("kind", value_cols).alias("value"),
        concat(
            _word("first", 3), lit(" "), _select_by_key("name", name_cols), separator
        ).alias("before"),
        concat(terminator, _word("next", 2), lit("=")).alias("after"),
        when(col("in_sample"), _random_choice("path", *_SAMPLE_PATHS))
        .otherwise(_random_choice("path", *_PATHS))
        .alias("path"),
        is_secret.alias("is_secret"),
    )


def _generate_seed_rows(spark: SparkSession, count: int) -> DataFrame:
    """Generate rows with an `id`, its SHA-512 `digest` and an array of pseudo-random `syllables`."""
    syllable_expr = f"split('{' '.join(_SYLLABLES)}', ' ')[int(pmod(xxhash64(id, place), {len(_SYLLABLES)}))]"
    digest_expr = prevent_inlining("sha2(string(id), 512)")
    digest_df = spark.range(count, numPartitions=4).selectExpr(
        "id", f"{digest_expr} AS digest"
    )
    syllable_array_expr = (
        f"transform(sequence(1, {_SYLLABLES_PER_ROW}), place -> {syllable_expr})"
    )
    return digest_df.selectExpr(
        "*", f"{prevent_inlining(syllable_array_expr)} AS syllables"
    )


def _build_value_columns() -> dict[str, Column]:
    hex_digest = col("digest")
    base64 = regexp_replace(F.base64(unhex(hex_digest)), r"\s", "")
    alphanumeric = translate(base64, "+/=", "")
    digits = translate(hex_digest, "abcdef", "")

    def build_provider_token(prefix: str, body: Column, length: int) -> Column:
        return concat(lit(prefix), left(body, lit(length)))

    key_block = concat_ws(
        "\n",
        lit("-----BEGIN PRIVATE KEY-----"),
        base64,
        lit("-----END PRIVATE KEY-----"),
    )
    uuid = regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    random_chars = _random_choice(
        "alphabet", hex_digest, hex_digest, upper(hex_digest), base64, alphanumeric
    )
    name_parts = [_random_choice(f"part {i}", *_NAME_PARTS) for i in range(3)]
    long_word = _word("long", 7)
    stem = _word("stem", 3)
    stem = _random_choice(
        "stem style",
        stem,
        initcap(stem),
        concat(translate(stem, "eo", "30"), initcap(stem)),
    )
    words = [_word(f"word {position}", 2 + position % 2) for position in range(6)]
    words[2] = _random_choice(
        "third", words[2], words[2], words[2], left(digits, lit(2))
    )
    symbol = _random_choice("mark", "", "", "@", "_", "#", "$")
    return {
        "issued": _random_choice(
            "provider",
            build_provider_token("AKIA", upper(alphanumeric), 16),
            build_provider_token("AIza", alphanumeric, 35),
            build_provider_token("ghp_", alphanumeric, 36),
            build_provider_token("sk-", alphanumeric, 48),
            build_provider_token("sk_live_", hex_digest, 24),
            build_provider_token(
                "xoxb-", concat_ws("-", left(digits, lit(12)), alphanumeric), 37
            ),
            key_block,
        ),
        "random": _random_choice(
            "form",
            uuid,
            *(
                left(random_chars, lit(length))
                for length in (16, 20, 24, 32, 40, 40, 64)
            ),
        ),
        "strong_password": left(
            translate(base64, "ABCDabcd+/", "!@#$%^*?&-"), _random_int("n", 14) + 8
        ),
        "weak_password": concat(
            stem,
            symbol,
            left(digits, _random_int("n", 4) + 1),
            _random_choice("end", "", "", "!", "x"),
        ),
        "passphrase": array_join(
            F.slice(array(*words), 1, _random_int("n", 4) + 3), " "
        ),
        "placeholder": _random_choice("placeholder", *_PLACEHOLDERS),
        "reference": _random_choice("reference", *_REFERENCES),
        "message": _random_choice("message", *_MESSAGES),
        "name": _random_choice(
            "style",
            concat(*name_parts),
            lower(concat_ws("_", *name_parts)),
            concat_ws("/", *name_parts),
        ),
        "word": _random_choice(
            "case",
            _word("long", 4),
            _word("long", 8),
            initcap(long_word),
            upper(long_word),
        ),
        "number": left(digits, _random_int("n", 14) + 6),
    }


def _random_int(salt: str, upper_bound: int | Column) -> Column:
    """Return a deterministic pseudo-random integer per row. Different salts give independent values."""
    return pmod(xxhash64("id", lit(salt)), lit(upper_bound)).cast("int")


def _random_choice(salt: str, *options: str | Column) -> Column:
    return elt(_random_int(salt, len(options)) + 1, *map(lit, options))


def _select_by_key(key_column: str, options: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col(key_column) == key, option) for key, option in options.items())
    )


def _word(salt: str, n_syllables: int) -> Column:
    start_expr = (
        f"int(pmod(xxhash64(id, '{salt}'), {_SYLLABLES_PER_ROW - n_syllables})) + 1"
    )
    return expr(f"array_join(slice(syllables, {start_expr}, {n_syllables}), '')")

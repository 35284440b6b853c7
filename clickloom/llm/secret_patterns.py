"""Java regular expressions that match candidate credentials and classify their context."""

# A key block may contain header lines and, when quoted, escaped newlines. A truncated block ends at its last data line.
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_WHOLE_KEY_BODY = rf"(?:[\w\s+/=\\:,.()]++|-(?!----))*+-----END {_KEY_LABEL}"
_CUT_KEY_BODY = r"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{16,}+)++"
_KEY_BLOCK = f"-----BEGIN {_KEY_LABEL}(?:{_WHOLE_KEY_BODY}|{_CUT_KEY_BODY})"

_ASSIGNMENT_OPERATOR = r"(?::=|=>|={1,3}+|:)[ \t]*+"
_CREDENTIAL_NAME = r"""(?i:key|token|secret|pass|pwd|credential|auth)[\w.-]{0,24}["'\]]{0,2}[ \t]{0,32}"""
_PADDING = rf"""(?:(?==)(?<!{_CREDENTIAL_NAME})==?+(?![\w"']))?"""

# A value after a credential name may contain any character. It extends to its closing quote or tag, or otherwise to
# whitespace, excluding any following parameter and sentence-ending punctuation.
_QUOTED_VALUE = "|".join(
    rf"{quote}(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'`"
)
_UNQUOTED_VALUE_CHAR = r"""(?:[^\s"'&;,.<]|[&;,](?![\w ]{2,32}=|\s|\z)|\.(?=\S)|<(?!/)|(?<![(\[{])["'](?=\w)|&(?!\S))"""
_NO_URL_OR_BLOCK = r"""(?!//|["']?(?:-----BEGIN|\w{1,16}://))"""
_NAMED_VALUE = rf"""{_ASSIGNMENT_OPERATOR}{_NO_URL_OR_BLOCK}(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE_CHAR}{{4,}}+)|>[^<\n]++(?=</)"""
_IN_URL = r"""(?<=//[^\s/:@]{0,64}):[^\s/"']+(?=@[\w\[])"""
_IN_SENTENCE = (
    rf"(?<= is )(?=[A-Za-z]{{0,20}}+[0-9@#$%&*]){_UNQUOTED_VALUE_CHAR}{{6,}}+"
)
_AFTER_OPTION = rf"(?<=(?:word|oken|cret|-key) )(?<=--[\w-]{{1,20}} )(?![-=:>]){_UNQUOTED_VALUE_CHAR}{{6,}}+"

# Other values stop at the first delimiter so that the match cannot consume a nested assignment.
_UNNAMED_VALUE = rf"""{_ASSIGNMENT_OPERATOR}{_NO_URL_OR_BLOCK}["']?+[^\s"'`=:,;&()<]{{6,}}+{_PADDING}"""
_LONG_TOKEN = rf"(?<![\w+/-])[\w+/-]{{16,}}+(?:\.[\w-]{{16,}}+){{0,2}}{_PADDING}"

CANDIDATE_PATTERN = "|".join(
    [
        f"(?=[=:>])(?:{_IN_URL}|(?<={_CREDENTIAL_NAME})(?:{_NAMED_VALUE})|{_UNNAMED_VALUE})",
        _KEY_BLOCK,
        f"(?<![a-z])(?:{_IN_SENTENCE}|{_AFTER_OPTION}|{_LONG_TOKEN})",
    ]
)
# The leading delimiters of a match, which are not part of the value.
VALUE_PREFIX_PATTERN = rf"""^(?:>|{_ASSIGNMENT_OPERATOR}["'`]?)(?=[\s\S])"""

# A name counts as context if it is followed by at most a few more name parts, a type or "is", and punctuation.
_TRAILING_NAME_PARTS = r"(?:[_.-][A-Za-z0-9]++|[A-Z][a-z]++|\d++){0,3}"
_NAME_VALUE_SEPARATOR = r"(?: is|: \w{1,8} =)?[ \t]*+(?:\W[ \t]*+){0,6}\z"
_CREDENTIAL_METADATA_WORDS = (
    "count|error|field|file|hash|hint|id|label|length|message|name|path|prompt|type|url"
)

PASSWORD_CONTEXT = rf"(?i:passw(?:or)?d|passphrase|pwd|(?<![a-z])pass|secret){_TRAILING_NAME_PARTS}{_NAME_VALUE_SEPARATOR}|//[^\s/:@]*:\z"
TOKEN_CONTEXT = (
    r"(?:(?i:token|bearer|basic|credentials?|auth(?:orization)?|(?:access|api|private|secret|(?<![a-z]))key)|Key)"
    rf"{_TRAILING_NAME_PARTS}{_NAME_VALUE_SEPARATOR}"
)
IDENTIFIER_CONTEXT = (
    r"(?:(?i:commit|revision|sha-?\d*|md5|digest|checksum|integrity|fingerprint|etag|uuid|number"
    rf"|(?:cache|foreign|primary|public|sort)\W?_?key)|(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{_CREDENTIAL_METADATA_WORDS}))"
    rf"{_NAME_VALUE_SEPARATOR}"
)

# Provider credential prefixes. Those that also start ordinary names must be followed by a long alphanumeric run.
PROVIDER_PREFIX = (
    r"^(?:AIza|eyJ|-----BEGIN)|(?<!\w)(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-)"
    r"|^(?:[rs]k[-_]|hf_|npm_|pypi-).*[A-Za-z0-9]{16}"
)
# A reference rather than a literal value: a variable, template placeholder, function call, path or dotted name.
REFERENCE = r"^(?:\$[{(]|\$[A-Z_]+\z|\$[a-z_]+\z|\{\{|%\(|<[\w -]+>\z|[~.]?/[a-z]+/|[a-z_]{2,}(?:\.[A-Za-z_]{2,}|[(\[]))"

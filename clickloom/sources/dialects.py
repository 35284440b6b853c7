"""CSV dialects and the SQL expressions that split lines into cells."""

from dataclasses import dataclass

# Matches a quoted cell (embedded quotes are doubled) or a cell without quotes, followed by `{separator}`.
_CELL_PATTERN = (
    r"""([ \r]*+"[^"]*+(?:""[^"]*+)*+"[ \r]*+|[^"{separator}]*+)[{separator}]"""
)


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Defaults to comma-separated cells, literal quotes and no extra columns.

    Attributes:
        separators: Candidate separators. Each file uses the first one that appears outside quotes in its header.
        quoted: Whether cells may be double-quoted to contain separators and doubled quotes. Multiline records are
            not supported.
        extra_columns: Whether undeclared columns are allowed and ignored.
    """

    separators: str = ","
    quoted: bool = False
    extra_columns: bool = False

    def __post_init__(self) -> None:
        if not self.separators or not set(self.separators) <= set(",;\t|"):
            raise ValueError(
                f"separators must be commas, semicolons, tabs or bars, not {self.separators!r}"
            )

    def separator(self, header: str) -> str:
        """Build SQL that detects a file's separator from its `header` line."""
        default_separator = f"'{self.separators[0]}'"
        if len(self.separators) == 1:
            return default_separator
        unquoted_text = (
            f"""regexp_replace({header}, '"[^"]*"', '')""" if self.quoted else header
        )
        return f"coalesce(regexp_substr({unquoted_text}, '[{self.separators}]'), {default_separator})"

    def cells(self, text: str, separator: str) -> str:
        """Build SQL that splits a line into unquoted, untrimmed cells, or returns null if its quoting is malformed."""
        if len(self.separators) == 1:
            separator = f"'{self.separators}'"
        if not self.quoted:
            return f"split({text}, replace({separator}, '|', '[|]'))"
        pattern = f"replace(r'{_CELL_PATTERN}', '{{separator}}', {separator})"
        matches = f"regexp_extract_all({text} || {separator}, {pattern})"
        unquoted_cell = f"""replace(regexp_replace({trim_sql("cell")}, r'\\A"|"\\z', ''), '""', '"')"""
        return f"IF(array_join({matches}, {separator}) = {text}, transform({matches}, cell -> {unquoted_cell}), NULL)"


LENIENT = Dialect(separators=",;\t", quoted=True, extra_columns=True)


def trim_sql(text: str) -> str:
    """Build SQL that trims leading and trailing spaces and carriage returns."""
    return f"btrim({text}, ' ' || chr(13))"

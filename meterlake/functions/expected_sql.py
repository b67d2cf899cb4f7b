"""DuckDB equivalents of the column functions, used to build expected test results."""

NUMBER_WORD_VALUES = """MAP {
    'cero': 0, 'uno': 1, 'dos': 2, 'tres': 3, 'cuatro': 4, 'cinco': 5, 'seis': 6, 'siete': 7,
    'ocho': 8, 'nueve': 9, 'diez': 10, 'once': 11, 'doce': 12, 'trece': 13, 'catorce': 14,
    'quince': 15, 'dieciséis': 16, 'diecisiete': 17, 'dieciocho': 18, 'diecinueve': 19,
    'veinte': 20, 'veintiuno': 21, 'veintidós': 22, 'veintitrés': 23, 'veinticuatro': 24,
    'veinticinco': 25, 'veintiséis': 26, 'veintisiete': 27, 'veintiocho': 28, 'veintinueve': 29,
    'treinta': 30, 'cuarenta': 40, 'cincuenta': 50, 'sesenta': 60, 'setenta': 70, 'ochenta': 80,
    'noventa': 90, 'cien': 100, 'doscientos': 200, 'trescientos': 300, 'cuatrocientos': 400,
    'quinientos': 500, 'seiscientos': 600, 'setecientos': 700, 'ochocientos': 800,
    'novecientos': 900, 'mil': 1000
}"""


def strip_accents(expr: str) -> str:
    return f"translate({expr}, 'áéíóúñÁÉÍÓÚÑ', 'aeiounAEIOUN')"


def title_case(expr: str) -> str:
    words = f"list_transform(string_split(lower({expr}), ' '), lambda w: upper(w[1]) || w[2:])"
    return f"array_to_string({words}, ' ')"


def parse_number_word(expr: str) -> str:
    return f"CAST(({NUMBER_WORD_VALUES})[lower({expr})] AS DOUBLE)"


def normalize_numeral(expr: str) -> str:
    pattern = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$"
    return f"nullif(regexp_extract(replace({expr}, ',', '.'), '{pattern}', 1), '')"


def number(expr: str) -> str:
    return f"coalesce({parse_number_word(expr)}, CAST({normalize_numeral(expr)} AS DOUBLE))"


def parse_iso_date(expr: str) -> str:
    pattern = r"(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?$"
    year, month, day = (
        f"regexp_extract(trim({expr}), '{pattern}', {n})" for n in (1, 2, 3)
    )
    default_to_one = "coalesce(nullif({}, ''), '1')".format
    return f"TRY_CAST({year} || '-' || {default_to_one(month)} || '-' || {default_to_one(day)} AS DATE)"


def parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def is_valid_email(expr: str) -> str:
    return f"regexp_full_match({expr}, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{{2,}}')"


def strip_country_code(expr: str) -> str:
    return f"CASE WHEN length({expr}) = 12 THEN {expr}[3:] ELSE {expr} END"


def day_parts(date_expr: str) -> str:
    return (
        f"strftime({date_expr}, '%Y') AS year, strftime({date_expr}, '%m') AS month, "
        f"strftime({date_expr}, '%d') AS day"
    )

"""Labelled sentences with synthetic PII and hard negatives, for training without labelled data."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.pii.expressions import iban_remainder, luhn_remainder

# Each template placeholder is replaced with a random character from its alphabet. In addition, "!"
# stands for a Luhn check digit and "??" for the IBAN check digits.
_ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "&": digits + "abcdef",
    "$": digits + "ABCDEF",
    "*": digits + ascii_lowercase + ascii_uppercase,
}
_PROSE_PREFIXES = ("~~~~~ ~~~ ", "~~ ~~~~~~, ", "~~~~~~~. ", "~~~~: ", "~~~ ~~~~\n", "")
_SUFFIXES = (" ~~~~ ~~", ".", ", ~~~", "\n~~~~~", '" ~~~', "")
_PHONE_PREFIXES = ("Phone: ", "call us on ", "Tel. ", "mobile ", "teléfono ", "Fax ")
_ALL_PHONE_PREFIXES = _PROSE_PREFIXES + _PHONE_PREFIXES
_CARD_PREFIXES = ("card number ", "Visa ", "credit card: ", "Karte ", "tarjeta ")
_SECRET_PREFIXES = (
    'token = "',
    "api_key: ",
    "Bearer ",
    "SECRET=",
    "password ",
    'auth="',
    "the key is ",
)
_REFERENCE_NUMBER_PREFIXES = (
    "order ",
    "Invoice no. ",
    "serial ",
    "tracking: ",
    "ticket ",
    "item ",
    "Ref. ",
)

# Each entry is (PII type or None for a hard negative, value templates, possible prefixes).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("~~~~ [at] ~~~~~ [dot] ~~~", "~~~.~~~(at)~~~~~.~~", "~~~~##[at]~~~~.com"),
        _PROSE_PREFIXES,
    ),
    (
        "email",
        ("~~~~~ at ~~~~~~~ dot com", "~.~~~~ at ~~~ dot ~~ dot uk"),
        (*_PROSE_PREFIXES, "mail "),
    ),
    (
        None,
        ("~~~~ at ~~~ dot ~~~~~", "~~~~~~ at ~~~~.^~~~~", "~~~~ at ~~~~~ dot ~~~~"),
        _PROSE_PREFIXES,
    ),
    (
        "ip",
        ("2&&&:&&&&:&&&&:&&&:&&&&:&&&&:&&&:&&&&", "2&&&:&&&::&&&&:&&"),
        (*_PROSE_PREFIXES, "IP "),
    ),
    (
        "ip",
        ("fe80::&&&&:&&&&:&&&&:&&&&", "2&&&:&&&:&&::&"),
        (*_PROSE_PREFIXES, "host "),
    ),
    (
        None,
        ("##:##:##", "#:##:##", "#:#:#", "##:##:##:###", "face::add"),
        (*_PROSE_PREFIXES, "time "),
    ),
    (
        "card",
        ("%##############!", "%###.####.####.###!", "%### #### #### ###!"),
        _PROSE_PREFIXES + _CARD_PREFIXES,
    ),
    (
        "card",
        ("%###############", "%###-####-####-####", "3### ###### #####"),
        _CARD_PREFIXES,
    ),
    (
        None,
        ("################", "#############", "##################"),
        _PROSE_PREFIXES + _REFERENCE_NUMBER_PREFIXES,
    ),
    (
        None,
        ("####-####-####", "19## 19## 20## 20##", "#### #### ####"),
        _PROSE_PREFIXES + _REFERENCE_NUMBER_PREFIXES,
    ),
    (
        "phone",
        ("(%##) ###-####", "%##-###-####", "%##.###.####", "0# ## ## ## ##"),
        _ALL_PHONE_PREFIXES,
    ),
    (
        "phone",
        ("0## #### ####", "0### / #######", "1-8##-###-####", "(0##) #######"),
        _ALL_PHONE_PREFIXES,
    ),
    (
        "phone",
        ("%#########", "###-####", "%## ### ###", "0##########", "%## ### ####"),
        _PHONE_PREFIXES,
    ),
    (
        None,
        ("20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "19##-20##", "20##-1#-0# 1#"),
        _PROSE_PREFIXES,
    ),
    (
        None,
        ("#######", "########", "#########", "##########", "############"),
        _PROSE_PREFIXES + _REFERENCE_NUMBER_PREFIXES,
    ),
    (
        None,
        ("% ### ###", "%#.###.###", "#.#######", "##.######", "## ## ## ##"),
        _PROSE_PREFIXES,
    ),
    (
        None,
        ("%##.##.###.##", "%##.###.#.###", "##.#.#####.###", "%##.###.###.###"),
        _PROSE_PREFIXES,
    ),
    (
        None,
        ("978-#-###-#####-#", "#-###-#####-#", "(19##) ###-###"),
        (*_PROSE_PREFIXES, "ISBN "),
    ),
    (None, ("%##-###-####", "###-##-####", "###-####"), _REFERENCE_NUMBER_PREFIXES),
    ("ssn", ("###-##-####",), (*_PROSE_PREFIXES, "SSN ")),
    ("ssn", ("#########", "### ## ####"), ("SSN: ", "social security no. ", "tax id ")),
    (
        "iban",
        ("DE?? #### #### #### #### ##", "GB??^^^^##############"),
        (*_PROSE_PREFIXES, "IBAN "),
    ),
    (
        "iban",
        ("FR?? #### #### #### #### #### ###", "ES??" + "#" * 20),
        (*_PROSE_PREFIXES, "Konto "),
    ),
    (
        None,
        ("^^############", "^^## ^^^^ ####", "^^##^^^^########"),
        _PROSE_PREFIXES + _REFERENCE_NUMBER_PREFIXES,
    ),
    (
        "secret",
        ("&" * 32, "&" * 40, "$" * 40, "&" * 64, "#" + "*" * 23, "*" * 39 + "#"),
        _SECRET_PREFIXES,
    ),
    (
        "secret",
        ("~~_^#" + "*" * 30, "~~~_^#" + "*" * 34, "AKIA#" + "^" * 15),
        _PROSE_PREFIXES + _SECRET_PREFIXES,
    ),
    (
        None,
        ("&" * 32, "&" * 40, "&" * 64),
        (*_PROSE_PREFIXES, "commit ", "sha256: ", 'checksum = "'),
    ),
    (
        None,
        ("&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&", "~~~/~~~~/20##/~~~~~-~~~-~~~~"),
        _PROSE_PREFIXES,
    ),
    (
        None,
        ("~~~~~~_~~~~~~~_~~~~_v#", "^~~~~~^~~~~~~^~~~~~~##", "~" * 22 + "#"),
        _PROSE_PREFIXES,
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of ``text`` and ground-truth ``spans``, determined by ``seed``."""
    cases = [
        "\t".join([kind or "", template, "|".join(prefixes)])
        for kind, templates, prefixes in _EXAMPLE_TEMPLATES
        for template in templates
    ]
    case = F.split(
        _choose_by_hash(F.split(F.lit("\r".join(cases)), "\r"), "case"), "\t"
    )
    examples_df = spark.range(seed << 32, (seed << 32) + num_rows).select(
        case[0].alias("kind"),
        _fill_template(
            _choose_by_hash(F.split(case[2], r"\|"), "lead"), "before"
        ).alias("before"),
        _fill_template(case[1], "value").alias("value"),
        _fill_template(
            _choose_by_hash(F.lit(list(_SUFFIXES)), "ending"), "after"
        ).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return examples_df.select(
        F.concat("before", _with_check_digits(F.col("value")), "after").alias("text"),
        F.filter(F.array(span), lambda x: x["kind"] != "").alias("spans"),
    )


def _choose_by_hash(choices: Column, salt: str) -> Column:
    return choices[F.pmod(F.hash("id", F.lit(salt)), F.size(choices))]


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
    )

    def fill_placeholder(char: Column, i: Column) -> Column:
        choices = F.coalesce(F.try_element_at(alphabets, char), char)
        choice = F.try_mod(F.abs(F.xxhash64("id", F.lit(salt), i)), F.length(choices))
        return F.substring(choices, choice.cast("int") + 1, 1)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _with_check_digits(value: Column) -> Column:
    luhn_digit = (10 - luhn_remainder(F.replace(value, F.lit("!"), F.lit("0")))) % 10
    iban_digits = 98 - iban_remainder(F.replace(value, F.lit("??"), F.lit("00")))
    return (
        F.when(
            value.contains("!"), F.replace(value, F.lit("!"), luhn_digit.cast("string"))
        )
        .when(
            value.contains("??"),
            F.replace(value, F.lit("??"), F.format_string("%02d", iban_digits)),
        )
        .otherwise(value)
    )

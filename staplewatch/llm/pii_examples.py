"""Synthetic training data for the redactor, for users who have no labelled texts of their own.

Every value is randomly generated from a format string; no real personal data is used.
"""

from pyspark.sql import DataFrame, SparkSession

from staplewatch.llm.pii_candidates import luhn_remainder_sql

# Format placeholders and the characters each is sampled from. "!" stands for a Luhn check digit.
ALPHABETS = {
    "#": "0123456789",
    "^": "3456",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "&": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "*": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}

_IDENTIFIER_CONTEXTS = (
    "order {}|invoice no. {}|serial: {}|ticket #{}|tracking {}|part {}|sku={}|isbn {}"
)

# Each template is (PII kind, value formats, context phrases). An empty kind marks a hard negative.
TEMPLATES = (
    (
        "email",
        "~~~~~ at ~~~~~~ dot com|~~~.~~~~ [at] ~~~~~ [dot] org|~~~~##(at)~~~~.net|~~~~ @ ~~~~.de",
        "{}|email {}|write to {}|contact: {}",
    ),
    ("", "look at ~~~~~~.com|sold at ~~~~~.~~|~~~~ at ~~~~.~~~", "{} in 2020|4 {}"),
    (
        "ip",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%|2001:db8::%%%%:%%%|fe80::%%%:%%%%:%%%%",
        "{}|from {}|client address {}|ip={}",
    ),
    ("", "##:##:##|#:##:##|#:#:#|##:##:##:##", "{}|at {}|from {}|ratio {}"),
    (
        "card",
        "^##############!|^###.####.####.###!|^### #### #### ###!|37############!",
        "{}|card {}|visa: {}|12 {}|{} 123|1.25 {}",
    ),
    (
        "card",
        "^### #### #### ####|^###-####-####-####",
        "card number {}|credit card: {}",
    ),
    (
        "",
        "################|###############|####-####-####-####",
        "{}|{}|{}|{}|" + _IDENTIFIER_CONTEXTS,
    ),
    (
        "phone",
        "(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|(0##) #### ####",
        "{}|{}|call {}|tel: {}|{} 2024",
    ),
    (
        "phone",
        "0## #### ####|0###/######|##########|### ### ###",
        "call me on {}|phone: {}|mobile {}|fax {}",
    ),
    (
        "",
        "##########|#########|########|############|### ### ###|## ### ###|####-####-###",
        "{}|{}|{} people|{} bytes|total ${}|timestamp {}|0.{}|" + _IDENTIFIER_CONTEXTS,
    ),
    ("", "###-###-####|###-##-####", _IDENTIFIER_CONTEXTS),
    ("ssn", "###-##-####", "{}|SSN {}|social security number: {}"),
    ("ssn", "### ## ####|#########", "ssn: {}|social security no. {}|taxpayer {}"),
    (
        "secret",
        "|".join(
            (
                "%" * 32,
                "%" * 40,
                "%" * 64,
                "*" * 24,
                "*" * 43,
                "~~_" + "*" * 32,
                "&" * 20,
            )
        ),
        'token = "{}"|api_key={}|password: {}|Bearer {}|secret key {}',
    ),
    (
        "",
        "|".join(
            ("%" * 32, "%" * 40, "%" * 64, "*" * 24, "~~~~~-~~~~-~~~~~~-####", "&" * 20)
        ),
        '{}|commit {}|checksum: {}|sha = "{}"|see /files/{}|build {}',
    ),
)

# Neutral filler text added before and after each phrase.
FILLERS = "|and then|as we noted,|it was|see also the|this one is|und die|pour la|en el|again."


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Deterministically generate ``count`` short texts labelled with their PII ``spans``."""

    def sample_array(options: str, salt: str) -> str:
        return f"get({options}, int(pmod(xxhash64(id, {salt}), size({options}))))"

    def sample_delimited(options: str, salt: int) -> str:
        return sample_array(f"split({options}, '[|]')", f"-{salt}")

    templates_sql = ", ".join(
        "array('{}', '{}', '{}')".format(*template) for template in TEMPLATES
    )
    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN " + sample_array(f"split('{alphabet}', '')", "i")
        for placeholder, alphabet in ALPHABETS.items()
    )
    remainder_sql = luhn_remainder_sql("regexp_replace(value, '[^0-9]', '') || '0'")
    check_digit_sql = f"string((10 - {remainder_sql}) % 10)"
    return (
        spark.range(count)
        .selectExpr(
            "id", sample_array(f"array({templates_sql})", "-1") + " AS template"
        )
        .selectExpr(
            "template[0] AS kind",
            f"array_join(transform(split({sample_delimited('template[1]', 2)}, ''),"
            f" (mark, i) -> CASE mark {placeholder_cases} ELSE mark END), '') AS value",
            f"concat_ws(' ', {sample_delimited(repr(FILLERS), 3)}, {sample_delimited('template[2]', 4)},"
            f" {sample_delimited(repr(FILLERS), 5)}) AS phrase",
        )
        .selectExpr(
            f"replace(phrase, '{{}}', replace(value, '!', {check_digit_sql})) AS text",
            "filter(array(struct(kind, instr(phrase, '{}') - 1 AS start,"
            " instr(phrase, '{}') - 1 + length(value) AS end)), s -> s.kind != '') AS spans",
        )
    )

"""Synthetic labelled sentences for training the PII detector when a corpus has no labelled spans.

All values are derived from hashes. Each sentence contains one templated value, preceded by a
positive cue for its kind, a negative cue that indicates a non-PII number, or no cue.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.pii_patterns import extract_digits, luhn_remainder

# Rules for labelling a value as PII: always, unless it follows a negative cue, only if it follows
# a positive cue, or never.
_ALWAYS, _UNLESS_DENIED, _IF_ANNOUNCED, _NEVER = range(4)

# Placeholders: # is any digit, N a digit from 2 to 9, X a hex digit, W a word and C a check digit.
_TEMPLATES = {
    (
        "email",
        _ALWAYS,
    ): "W@W.com|W.W##@W.W.org|W@W.W|W [at] W [dot] com|W(at)W.de|W{at}W{dot}W|"
    "W dot W at W dot org|W at W dot net|W @ W.com|W_W[at]W.fr",
    ("email", _IF_ANNOUNCED): "W at W.com|W.W at W.edu",
    (
        "email",
        _NEVER,
    ): "W at W.W|W at W.##|W at #.##|W at W.W.W|## @ #.##|W at 1##.N#.N#.1##|"
    "W at N#.1##.1##.1##|WW at WW.WW",
    (
        "ip",
        _ALWAYS,
    ): "2XXX:XXX:XXXX::XXXX|fe80::XXXX:XXXX|2XXX:XXX::X|1##[.]N#[.]#[.]N#|"
    "XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX|N# dot 1## dot # dot N#|1##.1##.N#[.]#",
    ("ip", _UNLESS_DENIED): "1##.N#.#.1##|N#.1##.1##.N#|1##.1##.1##.1##|#.#.#.#",
    (
        "ip",
        _NEVER,
    ): "1#:3#:4#|0#:1#:2#:##|abc::def|XX:XX:XX:XX:XX:XX|#:#:#|9##.8##.#.N#|::X|"
    "N.4##.7##.###",
    (
        "card",
        _UNLESS_DENIED,
    ): "4### #### #### ###C|52##.####.####.###C|4##############C|"
    "37## ###### ####C|4###########C|51## - #### - #### - ###C|6011/####/####/###C|"
    "###############C|4###_####_####_###C",
    ("card", _IF_ANNOUNCED): "4### #### #### ####|53##############|####-####-####-####|"
    "################|4###############",
    (
        "card",
        _NEVER,
    ): "19## 19## 20## 20##|17###########|9##################|XXa##############|"
    "4##############CfXX",
    (
        "phone",
        _ALWAYS,
    ): "+1 (N##) N##-####|+1 (###) ###-####|+4# ### #######|+3# # ## ## ## ##|"
    "+N# ### ####|(N##) N##-####|(0##) ### ####",
    (
        "phone",
        _UNLESS_DENIED,
    ): "N##-N##-####|N##.N##.####|1-8##-N##-####|0N ## ## ## ##|"
    "0N# #### ####|004# ### #######|0N##/#######|(0N) #### ####|0N### ######",
    ("phone", _IF_ANNOUNCED): "N#########|N##-####|0N########|N## ### ###|N## ## ## ##",
    (
        "phone",
        _NEVER,
    ): "20##-0N-1#|1#.0N.20##|0N/1#/19##|0N.0N.20##|N ### ###|N#.###.###|"
    "19##-20##|978-#-###-#####-#|N.#######|0.########|# # # # # # # #|20##-1#-2# 1#|N######|"
    "XXXa1N#########|XXe0N########XXf|N#########bXXX|XXcN######",
}

_POSITIVE_CUES = {
    "email": "email: |write to |contact |e-mail is |courriel : |correo ",
    "ip": "IP |host |from server |client address: |login from |gateway is ",
    "card": "card |card number: |Visa |credit card no. |carte |tarjeta |Kreditkarte ",
    "phone": "phone: |call |call me on |Tel. |mobile number is |téléphone : |Telefon |fax ",
}
_NEGATIVE_CUES = "order |order number: |invoice no. |tracking |serial |ISBN |version |id=|Rechnung |ref "
_WORDS = "anna|river|müller|josé|stone|the|and|lee|marché|north|blue|über|garden|of|casa|table"
_SUFFIXES = ' W|. W|, W|\nW|! W|) W|" W|| 1##.N#.#.1## W| N#.N#.1##.# W'


def generate_synthetic_sentences(
    spark: SparkSession, count: int, first: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans``, each determined solely by its row id."""
    templates = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(rule).alias("rule"),
            _random_choice(options, "shape"),
        )
        for (kind, rule), options in _TEMPLATES.items()
    )
    positive_cues = F.array(
        *(_random_choice(options, "cue") for options in _POSITIVE_CUES.values())
    )
    cue_by_kind = F.map_from_arrays(F.lit(list(_POSITIVE_CUES)), positive_cues)
    # Ordered by increasing evidence of PII, so the index can be compared with the template's rule.
    cues = F.array(
        _random_choice(_NEGATIVE_CUES, "cue"), F.lit(""), cue_by_kind[F.col("kind")]
    )
    cue_level = _random_index(3, "evidence")
    raw_value = F.col("unchecked")
    check_digit = (
        10 - luhn_remainder(extract_digits(F.translate(raw_value, "C", "0")))
    ) % 10
    start = F.length("opening")
    pii_span = F.struct(
        start.alias("start"), (start + F.length(raw_value)).alias("end"), "kind"
    )
    return (
        spark.range(first, first + count)
        .select(
            "id",
            F.inline(
                F.array(F.array(*templates)[_random_index(len(_TEMPLATES), "family")])
            ),
        )
        .withColumn("unchecked", _fill_template(F.col("shape")))
        .withColumn(
            "opening",
            F.concat(_random_choice(_WORDS, "first"), F.lit(" "), cues[cue_level]),
        )
        .select(
            F.concat(
                "opening",
                F.replace(raw_value, F.lit("C"), check_digit.cast("string")),
                _fill_template(_random_choice(_SUFFIXES, "ending")),
            ).alias("text"),
            F.when(cue_level >= F.col("rule"), F.array(pii_span))
            .otherwise(F.array())
            .alias("spans"),
        )
    )


def _random_index(num_choices: int, salt: str, *extra_cols: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt), *extra_cols), F.lit(num_choices)).cast(
        "int"
    )


def _random_choice(options: str, salt: str, *extra_cols: Column) -> Column:
    choices = F.split(F.lit(options), r"\|")
    return choices[_random_index(options.count("|") + 1, salt, *extra_cols)].alias(salt)


def _fill_template(template: Column) -> Column:
    return F.concat_ws("", F.transform(F.split(template, ""), _fill_placeholder))


def _fill_placeholder(char: Column, place: Column) -> Column:
    return (
        F.when(char == "#", _random_index(10, "digit", place).cast("string"))
        .when(char == "N", (_random_index(8, "digit", place) + 2).cast("string"))
        .when(char == "X", F.lower(F.hex(_random_index(16, "digit", place))))
        .when(char == "W", _random_choice(_WORDS, "word", place))
        .otherwise(char)
    )

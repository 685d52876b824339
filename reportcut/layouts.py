"""Declarative catalogue of the fixed-width report layout.

A report body (``mfile``) starts at the first ``FULL``: a 320-character header
followed by segment blocks.  A segment starts with its two-letter code; its
fields sit at fixed offsets counted from the code's first letter.  There is no
length prefix or terminator, so a segment is found by searching for its
*marker* (the code plus a trailing space, and for most codes a leading space)
and its fields are cut from a window of ``window`` characters.

Offsets are 0-based and end-exclusive, like Python slices.  A field's ``kind``
names the conversion applied in the ``typed`` profile; the ``raw`` profile keeps
every field as an untrimmed string.  Keep rules are written against a field
accessor (see :mod:`reportcut.operators.segments`) and are evaluated on the
strings *before* any numeric or date conversion.

Two profiles exist:

``raw``
    23 tables from 29 codes, string fields, batch-wide match keys, and per
    report candidate counts and key lists on the header.
``typed``
    18 tables from 23 codes, amounts/counters/dates converted, months reordered
    to ``YYYYMM``, stricter keep rules.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportcut.functions import rules as R

RAW = "raw"
TYPED = "typed"
PROFILES = (RAW, TYPED)

# Typed conversions a field may carry.
YM = "ym"  # MM/YYYY reordered to YYYYMM by position
AMT = "amt"  # money text to a whole number
INT = "int"  # integer or null
FLOAT = "float"  # double or null
DATE = "date"  # MM/DD/YYYY to a date or null
SALARY = "salary"  # amount plus a separate NV indicator column
LSTRIP = "lstrip"  # leading white space removed


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    end: int
    kind: str | None = None
    typed_name: str | None = None

    @property
    def width(self) -> int:
        return self.end - self.start


@dataclass(frozen=True)
class Code:
    code: str
    marker: str
    description: str
    window: int
    raw_fields: tuple[Field, ...] | None = None

    @property
    def space_led(self) -> bool:
        return self.marker.startswith(" ")


Rule = Callable[["object"], Column]


@dataclass(frozen=True)
class SegmentTable:
    name: str
    codes: tuple[Code, ...]
    fields: tuple[Field, ...]
    raw_rule: Rule
    typed_name: str | None = None
    typed_rule: Rule | None = None
    typed_codes: tuple[str, ...] | None = None
    typed_fields: tuple[Field, ...] | None = None

    def codes_for(self, profile: str) -> tuple[Code, ...]:
        if profile == TYPED and self.typed_codes is not None:
            return tuple(c for c in self.codes if c.code in self.typed_codes)
        return self.codes

    def fields_for(self, profile: str) -> tuple[Field, ...]:
        if profile == TYPED and self.typed_fields is not None:
            return self.typed_fields
        return self.fields

    def rule_for(self, profile: str) -> Rule:
        return self.typed_rule if profile == TYPED else self.raw_rule

    def output_name(self, profile: str) -> str:
        return self.typed_name if profile == TYPED else self.name


def _f(name: str, start: int, end: int, kind: str | None = None, typed_name: str | None = None) -> Field:
    return Field(name, start, end, kind, typed_name)


# ---------------------------------------------------------------------------
# Header: 27 fields at fixed offsets from the F of FULL.
# ---------------------------------------------------------------------------

HEADER_FIELDS: tuple[Field, ...] = (
    _f("report_type", 0, 4),
    _f("customer_reference_no", 5, 17),
    _f("member_no", 18, 28),
    _f("consumer_referral_no", 29, 32),
    _f("ecoa_inquiry_type", 34, 35),
    _f("output_format_code", 36, 37),
    _f("hit_no_hit_designator", 41, 42),
    _f("file_since_date", 43, 53, DATE),
    _f("last_activity_date", 54, 64, DATE),
    _f("this_report_date", 65, 75, DATE),
    _f("last_name", 80, 105),
    _f("first_name", 106, 121),
    _f("middle_name_or_initial", 122, 137),
    _f("suffixs", 138, 140),
    _f("spouses_name", 141, 156),
    _f("record_code_ss", 160, 162),
    _f("subjects_sin", 162, 171),
    _f("subjects_birth_age_date", 172, 182, DATE),
    _f("record_code_so", 190, 192),
    _f("total_no_of_inquiries", 202, 205),
    _f("warning_message", 208, 209),
    _f("alert_indicator_flag", 210, 211),
    _f("segment_counter", 240, 302),
    _f("alert_flag", 312, 314),
    _f("deposit_flag", 315, 316),
    _f("safescan_byte_1", 317, 318),
    _f("safescan_is_byte_2", 318, 319),
)

# Name suffixes accepted by the typed name table, and the two account
# alphabets of the chequing/saving table (R and Z are not account types).
NAME_SUFFIXES = ("SR", "JR", "1 ", "2 ", "3 ", "4 ", "XX", "  ", "")
ACCOUNT_TYPES = "ABCDEFGHIJKLMNOPQSTUVWXY "
ACCOUNT_STATUSES = "ABCDQTUXZ "


def _all(*cols: Column) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


# ---------------------------------------------------------------------------
# Segment tables, in load order.
# ---------------------------------------------------------------------------

@functools.cache
def address_table(max_city_len: int = 4) -> SegmentTable:
    """The address table; a longer city than ``max_city_len`` rejects the row."""
    return SegmentTable(
        name="address",
        typed_name="address",
        codes=(
            Code("CA", " CA ", "current address", 119),
            Code("FA", " FA ", "former address", 119),
            Code("F2", " F2 ", "former address", 119),
        ),
        fields=(
            _f("street_number", 3, 13),
            _f("street_name_direction_apartment", 14, 40),
            _f("city", 80, 100),
            _f("province", 101, 103),
            _f("postal_code", 104, 110),
            _f("residence_since", 111, 118, YM),
            _f("indicator_code", 118, 119),
        ),
        raw_rule=lambda f: _all(
            R.stripped_length(f.city) <= max_city_len,
            R.stripped_length(f.province) == 2,
            R.stripped_length(f.postal_code) == 6,
        ),
        typed_rule=lambda f: _all(
            R.stripped_length(f.city) <= max_city_len,
            R.stripped_length(f.province) == 2,
            R.stripped_length(f.postal_code) == 6,
            R.six_digit_month_ok(f.residence_since),
        ),
    )


ADDRESS = address_table()

NAME = SegmentTable(
    name="name",
    typed_name="name",
    codes=(
        Code("AK", " AK ", "also known as", 97),
        Code("FN", "FN ", "also known as", 97),
    ),
    fields=(
        _f("last_name", 3, 28),
        _f("first_name", 29, 44),
        _f("middle_name_initial", 45, 60),
        _f("suffix", 61, 63),
        _f("spouse_name", 80, 95),
        _f("legal_name_change", 96, 97),
    ),
    raw_rule=lambda f: F.lit(True),
    typed_rule=lambda f: _all(
        R.name_ok(f.last_name),
        R.name_ok(f.first_name),
        R.name_ok(f.middle_name_initial),
        R.name_ok(f.spouse_name),
        R.one_of(f.suffix, NAME_SUFFIXES),
        R.one_of(f.legal_name_change, ("L", " ")),
    ),
)

DEATH = SegmentTable(
    name="death",
    typed_name="death",
    codes=(Code("DT", "DT ", "death", 10),),
    fields=(_f("subject_death_date", 3, 10, YM),),
    raw_rule=lambda f: R.month_year_ok(f.subject_death_date),
    typed_rule=lambda f: R.six_digit_month_ok(f.subject_death_date) & ~R.is_blank(f.subject_death_date),
)

EMPLOYMENT = SegmentTable(
    name="employment",
    typed_name="employment",
    codes=(
        Code("ES", "ES ", "current employment situation", 126),
        Code("EF", " EF ", "former employment situation", 126),
        Code("E2", " E2 ", "former employment situation", 126),
    ),
    fields=(
        _f("occupation", 3, 37),
        _f("employer", 38, 72),
        _f("city_of_employment", 80, 88),
        _f("province_of_employment", 89, 91),
        _f("date_employed", 92, 99, YM),
        _f("date_verified", 100, 107, YM),
        _f("verification_status", 108, 109),
        _f("monthly_salary_indicator", 110, 118, SALARY),
        _f("date_left", 119, 126, YM),
    ),
    raw_rule=lambda f: _all(
        R.month_year_or_blank_ok(f.date_employed),
        R.month_year_or_blank_ok(f.date_verified),
        R.month_year_or_blank_ok(f.date_left),
        R.letters_or_blank_ok(f.city_of_employment),
        R.letters_or_blank_ok(f.province_of_employment),
        f.monthly_salary_indicator.contains("$"),
    ),
    typed_rule=lambda f: _all(
        R.six_digit_month_ok(f.date_employed),
        R.six_digit_month_ok(f.date_verified),
        R.six_digit_month_ok(f.date_left),
        R.letters_or_blank_ok(f.city_of_employment),
        R.letters_or_blank_ok(f.province_of_employment),
        f.monthly_salary_indicator.contains("$"),
    ),
)

OTHER_INCOME = SegmentTable(
    name="other_income",
    typed_name="other_income",
    codes=(Code("OI", " OI ", "other income", 68),),
    fields=(
        _f("date_reported", 3, 10, YM),
        _f("income_amount_or_blank_if_not_avaiable", 11, 17, AMT, typed_name="income_amount"),
        _f("income_source", 18, 58),
        _f("date_verified", 59, 66, YM),
        _f("verification_status", 67, 68),
    ),
    raw_rule=lambda f: R.month_year_ok(f.date_reported) & R.month_year_ok(f.date_verified),
    typed_rule=lambda f: R.six_digit_month_ok(f.date_reported) & R.six_digit_month_ok(f.date_verified),
)

BANKRUPTCY = SegmentTable(
    name="bankruptcy",
    typed_name="bankruptcy",
    codes=(Code("BP", "BP ", "bankruptcy", 143),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_filed", 5, 12, YM),
        _f("name_court", 13, 33),
        _f("court_number", 52, 62),
        _f("type_bankruptcy", 63, 64),
        _f("how_filed", 65, 66),
        _f("deposition_codes", 67, 68),
        _f("amount_liability", 69, 75, AMT),
        _f("asset_amount", 80, 86, AMT),
        _f("date_settled", 87, 94, YM),
        _f("narrative_code_1", 95, 97),
        _f("narrative_code_2", 98, 100),
        _f("case_number", 101, 143),
    ),
    raw_rule=lambda f: R.one_of(f.how_filed, ("S", "J", " ")) & R.one_of(f.type_bankruptcy, ("B", "I", " ")),
    typed_rule=lambda f: _all(
        R.one_of(f.how_filed, ("S", "J", " ")),
        R.one_of(f.type_bankruptcy, ("B", "I", " ")),
        R.flush_left_ok(f.case_number),
        R.six_digit_month_ok(f.date_filed),
        R.six_digit_month_ok(f.date_settled),
        R.two_letter_code_ok(f.narrative_code_1),
        R.two_letter_code_ok(f.narrative_code_2),
    ),
)

COLLECTION = SegmentTable(
    name="collection",
    typed_name="collection",
    codes=(Code("CO", " CO ", "collection", 177),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_reported", 5, 12, YM),
        _f("name_member", 13, 33),
        _f("member_number", 52, 62),
        _f("amount", 63, 69, AMT),
        _f("balance", 70, 76, AMT),
        _f("type", 77, 78),
        _f("narrative_code_1", 80, 82),
        _f("narrative_code_2", 83, 85),
        _f("industry_code", 86, 88),
        _f("reason_code", 89, 90),
        _f("date_paid", 91, 98, YM),
        _f("date_last_payment", 99, 106, YM),
        _f("creditors_account_number_and_name", 107, 157),
        _f("ledger_number", 160, 177),
    ),
    raw_rule=lambda f: _all(
        R.one_of(f.type, ("P", "U", " ")),
        R.month_year_or_blank_ok(f.date_reported),
        R.month_year_or_blank_ok(f.date_paid),
        R.month_year_or_blank_ok(f.date_last_payment),
        R.stripped_length(f.member_number) == 10,
    ),
    typed_rule=lambda f: _all(
        R.one_of(f.type, ("P", "U", " ")),
        R.six_digit_month_ok(f.date_reported),
        R.six_digit_month_ok(f.date_paid),
        R.six_digit_month_ok(f.date_last_payment),
        R.member_number_ok(f.member_number),
        R.flush_left_ok(f.creditors_account_number_and_name),
        R.two_letter_code_ok(f.narrative_code_1),
        R.two_letter_code_ok(f.narrative_code_2),
    ),
)

SECURED_LOAN = SegmentTable(
    name="secured_loan",
    typed_name="secured_loan",
    codes=(Code("FM", "FM ", "secured loan", 140),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_filed", 5, 12, YM),
        _f("name_court", 13, 33),
        _f("court_number", 52, 62),
        _f("industry_code", 63, 65),
        _f("maturity_date", 66, 73, YM),
        _f("narrative_code_1", 73, 76),
        _f("narrative_code_2", 77, 79),
        _f("creditors_name_address_amount", 80, 140, LSTRIP),
    ),
    raw_rule=lambda f: _all(
        R.stripped_length(f.industry_code) == 2,
        R.month_year_or_blank_ok(f.date_filed),
        R.month_year_or_blank_ok(f.maturity_date),
    ),
    typed_rule=lambda f: _all(
        R.two_letter_code_ok(f.industry_code),
        R.two_letter_code_ok(f.narrative_code_1),
        R.two_letter_code_ok(f.narrative_code_2),
        R.six_digit_month_ok(f.date_filed),
        R.six_digit_month_ok(f.maturity_date),
        R.blank_or_digit_led(f.creditors_name_address_amount),
    ),
)

LEGAL_ITEM = SegmentTable(
    name="legal_item",
    typed_name="legal_item",
    codes=(Code("LI", "LI ", "legal item", 300),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_filed", 5, 12, YM),
        _f("name_court", 13, 33),
        _f("court_number", 52, 62),
        _f("amount", 63, 69, AMT),
        _f("type_code", 70, 71),
        _f("date_satisfied", 72, 79, YM),
        _f("status_code", 80, 81),
        _f("date_verified", 82, 89),
        _f("narrative_code_1", 90, 92),
        _f("narrative_code_2", 93, 95),
        _f("defendant", 96, 136),
        _f("case_number", 137, 159),
        _f("case_number_continued", 160, 180),
        _f("plaintiff", 181, 221),
        _f("laywer_name_address", 240, 300),
    ),
    raw_rule=lambda f: _all(
        R.one_of(f.type_code, ("A", "J", "F")) | R.one_of(f.status_code, ("D", "S", "T")),
        R.no_backslash(f.amount),
        R.not_space_led(f.name_court),
    ),
    typed_rule=lambda f: _all(
        R.one_of(f.type_code, ("A", "J", "F")) | R.one_of(f.status_code, ("D", "S", "T")),
        R.no_backslash(f.amount),
        R.not_space_led(f.name_court),
        R.six_digit_month_ok(f.date_filed),
        R.six_digit_month_ok(f.date_satisfied),
        R.two_letter_code_ok(f.narrative_code_1),
        R.two_letter_code_ok(f.narrative_code_2),
    ),
)

FORECLOSURE = SegmentTable(
    name="foreclosure",
    codes=(Code("FO", " FO ", "foreclosure", 67),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_reported", 5, 12),
        _f("date_checked", 13, 20),
        _f("narrative_code_1", 21, 23),
        _f("narrative_code_2", 24, 26),
        _f("member_number_or_member_narrative", 27, 67),
    ),
    raw_rule=lambda f: R.month_year_ok(f.date_reported) | R.month_year_ok(f.date_checked),
)

NON_RESPONSIBILITY = SegmentTable(
    name="non_responsibility",
    codes=(Code("NR", " NR ", "non-responsibility", 20),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_reported", 5, 12),
        _f("person_filling", 13, 14),
        _f("narrative_code_1", 15, 17),
        _f("narrative_code_2", 18, 20),
    ),
    raw_rule=lambda f: R.month_year_ok(f.date_reported) | R.one_of(f.person_filling, ("S", "W", "B")),
)

MARITAL_ITEM = SegmentTable(
    name="marital_item",
    typed_name="marital_item",
    codes=(Code("MI", " MI ", "marital item", 200),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_reported", 5, 12, YM),
        _f("name_court", 13, 33),
        _f("telephone_area_code", 34, 37),
        _f("telephone_number", 38, 46),
        _f("extension", 47, 51),
        _f("member_number", 52, 62),
        _f("action_code", 63, 64),
        _f("date_verified", 65, 72, YM),
        _f("amount", 80, 122),
        _f("additional_details", 160, 200),
    ),
    raw_rule=lambda f: R.month_year_ok(f.date_reported) & R.month_year_ok(f.date_verified),
    typed_rule=lambda f: _all(
        R.six_digit_month_ok(f.date_reported),
        R.six_digit_month_ok(f.date_verified),
        R.member_number_ok(f.member_number),
        R.one_of(f.action_code, ("S", " ")),
    ),
)

TAX_LIEN = SegmentTable(
    name="tax_lien",
    codes=(Code("TL", " TL ", "tax lien", 136),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_filed", 5, 12),
        _f("name_court", 13, 33),
        _f("court_number", 46, 56),
        _f("amount", 57, 63),
        _f("industry_code", 64, 66),
        _f("date_released", 67, 74),
        _f("date_verified", 80, 87),
        _f("narrative_code_1", 88, 90),
        _f("narrative_code_2", 91, 93),
        _f("case_number", 94, 136),
    ),
    raw_rule=lambda f: _all(
        R.month_year_ok(f.date_filed),
        R.month_year_ok(f.date_verified),
        R.month_year_ok(f.date_released),
        R.stripped_length(f.industry_code) == 2,
    ),
)

FINANCIAL_COUNSELOR = SegmentTable(
    name="financial_counselor",
    codes=(Code("FC", " FC ", "financial counselor", 54),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_reported", 5, 12),
        _f("member_number", 13, 23),
        _f("amount", 24, 30),
        _f("date_checked", 31, 38),
        _f("date_settled", 39, 46),
        _f("narrative_code_1", 47, 49),
        _f("narrative_code_2", 50, 52),
        _f("status_code", 53, 54),
    ),
    raw_rule=lambda f: _all(
        R.month_year_ok(f.date_reported),
        R.month_year_ok(f.date_checked),
        R.month_year_ok(f.date_settled),
        R.one_of(f.status_code, ("S", "I", "V")),
        R.member_number_ok(f.member_number),
    ),
)

GARNISHMENT = SegmentTable(
    name="garnishment",
    typed_name="garnishment",
    codes=(Code("GN", " GN ", "garnishment", 280),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_reported", 5, 12, YM),
        _f("name_court", 13, 33),
        _f("court_number", 46, 56),
        _f("amount", 57, 63, AMT),
        _f("date_satisfied", 64, 71, YM),
        _f("date_checked", 72, 79, YM),
        _f("narrative_code_1", 80, 82),
        _f("narrative_code_2", 83, 85),
        _f("case_number", 86, 128),
        _f("plaintiff", 129, 159),
        _f("plaintiff_continued", 160, 172),
        _f("garnishee", 173, 213),
        _f("defendant", 214, 280),
    ),
    raw_rule=lambda f: _all(
        R.month_year_or_blank_ok(f.date_reported),
        R.month_year_or_blank_ok(f.date_checked),
        R.month_year_or_blank_ok(f.date_satisfied),
    ),
    typed_rule=lambda f: _all(
        R.six_digit_month_ok(f.date_reported),
        R.six_digit_month_ok(f.date_checked),
        R.six_digit_month_ok(f.date_satisfied),
    ),
)

TRADE_CHECK = SegmentTable(
    name="trade_check",
    typed_name="trade_check",
    codes=(Code("TC", "TC ", "trade check", 201),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("account_designator_code", 5, 6),
        _f("autodata_indicator", 6, 7),
        _f("name_member", 8, 28),
        _f("telephone_area_code", 29, 32),
        _f("telephone_number", 33, 41),
        _f("extension", 42, 46),
        _f("member_number", 47, 57),
        _f("date_reported", 58, 65, YM),
        _f("date_opened", 66, 73, YM),
        _f("high_credit", 74, 79, AMT),
        _f("terms", 80, 84, AMT),
        _f("balance", 85, 90, AMT),
        _f("past_due", 91, 96, AMT),
        _f("type_code", 97, 98),
        _f("rate_code", 98, 99),
        _f("day_counter_30", 100, 102, INT),
        _f("day_counter_60", 103, 105, INT),
        _f("day_counter_90", 106, 108, INT),
        _f("months_reviewed", 109, 111, INT),
        _f("date_last_activity", 112, 119, YM),
        _f("account_number", 120, 135),
        _f("previous_high_rate_1", 161, 162, FLOAT),
        _f("previous_high_date_1", 163, 170, YM),
        _f("previous_high_rate_2", 172, 173, FLOAT),
        _f("previous_high_date_2", 174, 181, YM),
        _f("previous_high_rate_3", 183, 184, FLOAT),
        _f("previous_high_date_3", 185, 192, YM),
        _f("narrative_code_1", 196, 198),
        _f("narrative_code_2", 199, 201),
    ),
    raw_rule=lambda f: (f.autodata_indicator == "*") | R.one_of(f.account_designator_code, ("I", "J", "U")),
    typed_rule=lambda f: _all(
        (f.autodata_indicator == "*") | R.one_of(f.account_designator_code, ("I", "J", "U")),
        R.six_digit_month_ok(f.date_reported),
        R.six_digit_month_ok(f.date_opened),
        R.six_digit_month_ok(f.date_last_activity),
        R.six_digit_month_ok(f.previous_high_date_1),
        R.six_digit_month_ok(f.previous_high_date_2),
        R.six_digit_month_ok(f.previous_high_date_3),
    ),
)

NONMEMBER_TRADE_CHECK = SegmentTable(
    name="nonmember_trade_check",
    codes=(Code("NT", " NT ", "non-member trade check", 93),),
    fields=(
        _f("date_reported", 3, 10),
        _f("type_code", 11, 12),
        _f("rating_code_0_or_greater", 13, 14),
        _f("rating_code_less_than_0", 15, 16),
        _f("date_opened", 17, 24),
        _f("narrative_code_1", 25, 27),
        _f("narrative_code_2", 28, 30),
        _f("customer_narrative", 31, 71),
        _f("high_credit_amount", 71, 78),
        _f("balance", 80, 86),
        _f("past_due_amount", 87, 93),
    ),
    raw_rule=lambda f: R.month_year_ok(f.date_reported) & R.month_year_ok(f.date_opened),
)

CHEQUING_SAVING = SegmentTable(
    name="chequing_saving",
    typed_name="chequing_saving",
    codes=(Code("CS", " CS ", "chequing and saving", 134),),
    fields=(
        _f("foreign_bureau_code", 3, 4),
        _f("date_reported", 5, 12, YM),
        _f("name_member", 13, 33),
        _f("telephone_area_code", 34, 37),
        _f("telephone_number", 38, 46),
        _f("extension", 47, 51),
        _f("member_number", 52, 62),
        _f("date_opened", 63, 70, YM),
        _f("amount", 80, 95),
        _f("type_account", 96, 97),
        _f("narrative_code_1", 98, 100),
        _f("status_code", 101, 102),
        _f("nsf_information", 103, 118),
        _f("account_number", 119, 134),
    ),
    raw_rule=lambda f: _all(
        R.digits_or_blank_ok(f.telephone_area_code),
        R.member_number_ok(f.member_number),
        R.within(f.type_account, ACCOUNT_TYPES),
        R.within(f.status_code, ACCOUNT_STATUSES),
    ),
    typed_rule=lambda f: _all(
        R.member_number_ok(f.member_number),
        R.within(f.type_account, ACCOUNT_TYPES),
        R.within(f.status_code, ACCOUNT_STATUSES),
        R.six_digit_month_ok(f.date_reported),
        R.six_digit_month_ok(f.date_opened),
        R.two_letter_code_ok(f.narrative_code_1),
    ),
)

FOREIGN_BUREAU = SegmentTable(
    name="foreign_bureau",
    typed_name="foreign_bureau",
    codes=(
        Code(
            "FB",
            " FB ",
            "foreign bureau",
            72,
            raw_fields=(
                _f("date_reported_or_inquries", 3, 10),
                _f("foreign_bureau_code", 11, 12),
                _f("city_narrative", 13, 31),
                _f("province_narrative", 32, 72),
            ),
        ),
        Code(
            "FI",
            " FI ",
            "foreign bureau inquries",
            53,
            raw_fields=(
                _f("date_reported_or_inquries", 3, 13),
                # An inquiry carries no bureau code: always the empty string.
                _f("foreign_bureau_code", 0, 0),
                _f("city_narrative", 14, 32),
                _f("province_narrative", 33, 53),
            ),
        ),
    ),
    fields=(
        _f("date_reported_or_inquries", 3, 10),
        _f("foreign_bureau_code", 11, 12),
        _f("city_narrative", 13, 31),
        _f("province_narrative", 32, 72),
    ),
    raw_rule=lambda f: F.when(
        R.stripped_length(f.date_reported_or_inquries) == 7, R.month_year_ok(f.date_reported_or_inquries)
    ).otherwise(R.month_day_year_ok(f.date_reported_or_inquries)),
    typed_rule=lambda f: F.lit(True),
    typed_codes=("FI",),
    typed_fields=(
        _f("date_inquiry", 3, 13, DATE),
        _f("city_narrative", 14, 32),
        _f("province_narrative", 33, 53),
    ),
)

LOCAL_SPECIAL_SERVICE = SegmentTable(
    name="local_special_service",
    typed_name="locate_special_service",
    codes=(Code("LO", " LO ", "local or special service", 62),),
    fields=(
        _f("date_reported", 3, 10, YM),
        _f("name_member", 11, 31),
        _f("telephone_area_code", 32, 35),
        _f("telephone_number", 36, 44),
        _f("extension", 45, 49),
        _f("member_number", 50, 60),
        _f("type_code", 61, 62),
    ),
    raw_rule=lambda f: (R.stripped_length(f.date_reported) != 7) | R.month_year_ok(f.date_reported),
    typed_rule=lambda f: R.six_digit_month_ok(f.date_reported) & R.member_number_ok(f.member_number),
)

INQURIES = SegmentTable(
    name="inquries",
    typed_name="inquries",
    codes=(Code("IQ", " IQ ", "inquries", 63),),
    fields=(
        _f("date_inquiry", 3, 13, DATE),
        _f("name_member", 14, 34),
        _f("telephone_area_code", 35, 38),
        _f("telephone_number", 39, 47),
        _f("extension", 48, 52),
        _f("member_number", 53, 63),
    ),
    raw_rule=lambda f: (R.stripped_length(f.date_inquiry) != 10) | R.month_day_year_ok(f.date_inquiry),
    typed_rule=lambda f: R.member_number_ok(f.member_number),
)

CONSUMER_DECLARATION = SegmentTable(
    name="consumer_declaration",
    typed_name="consumer_declaration",
    codes=(Code("CD", " CD ", "consumer declaration", 428),),
    fields=(
        _f("date_reported", 3, 10, YM),
        _f("date_purged", 11, 18, YM),
        _f("declaration", 19, 79),
        _f("declaration_continued_1", 80, 158),
        _f("declaration_continued_2", 160, 238),
        _f("declaration_continued_3", 240, 318),
        _f("declaration_continued_4", 320, 398),
        _f("declaration_continued_end", 400, 428),
    ),
    raw_rule=lambda f: (R.stripped_length(f.date_reported) == 7) & R.month_year_ok(f.date_reported),
    typed_rule=lambda f: R.six_digit_month_ok(f.date_reported) & R.six_digit_month_ok(f.date_purged),
)

BUREAU_SCORE = SegmentTable(
    name="bureau_score",
    typed_name="bureau_score",
    codes=(Code("BS", " BS ", "bureau score", 79),),
    fields=(
        _f("product_score", 3, 8, INT),
        _f("first_reason_code", 9, 11),
        _f("second_reason_code", 12, 14),
        _f("third_reason_code", 15, 17),
        _f("fourth_reason_code", 18, 20),
        _f("reject_message_code", 21, 22),
        _f("reserved", 26, 28),
        _f("product_identifier", 77, 79),
    ),
    raw_rule=lambda f: R.score_ok(f.product_score),
    typed_rule=lambda f: R.score_ok(f.product_score),
)

# Raw profile: 23 tables in load order.
RAW_TABLES: tuple[SegmentTable, ...] = (
    ADDRESS,
    NAME,
    DEATH,
    EMPLOYMENT,
    OTHER_INCOME,
    BANKRUPTCY,
    COLLECTION,
    SECURED_LOAN,
    LEGAL_ITEM,
    FORECLOSURE,
    NON_RESPONSIBILITY,
    MARITAL_ITEM,
    TAX_LIEN,
    FINANCIAL_COUNSELOR,
    GARNISHMENT,
    TRADE_CHECK,
    NONMEMBER_TRADE_CHECK,
    CHEQUING_SAVING,
    FOREIGN_BUREAU,
    INQURIES,
    LOCAL_SPECIAL_SERVICE,
    CONSUMER_DECLARATION,
    BUREAU_SCORE,
)

# Typed profile: 18 tables in load order (discontinued codes are raw only).
TYPED_TABLES: tuple[SegmentTable, ...] = (
    ADDRESS,
    NAME,
    DEATH,
    EMPLOYMENT,
    OTHER_INCOME,
    BANKRUPTCY,
    COLLECTION,
    SECURED_LOAN,
    LEGAL_ITEM,
    MARITAL_ITEM,
    GARNISHMENT,
    TRADE_CHECK,
    CHEQUING_SAVING,
    FOREIGN_BUREAU,
    INQURIES,
    LOCAL_SPECIAL_SERVICE,
    CONSUMER_DECLARATION,
    BUREAU_SCORE,
)

HEADER = "header"


def tables_for(profile: str) -> tuple[SegmentTable, ...]:
    if profile == RAW:
        return RAW_TABLES
    if profile == TYPED:
        return TYPED_TABLES
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def table(name: str, profile: str) -> SegmentTable:
    """Look up a segment table by its output name in a profile."""
    for t in tables_for(profile):
        if t.output_name(profile) == name:
            return t
    raise KeyError(f"no {profile} table named {name!r}")


def all_codes(profile: str) -> tuple[Code, ...]:
    """Every code of a profile, in table order then code order."""
    return tuple(c for t in tables_for(profile) for c in t.codes_for(profile))


def target_names(profile: str) -> tuple[str, ...]:
    """Output targets of a profile: its segment tables, then the header."""
    return tuple(t.output_name(profile) for t in tables_for(profile)) + (HEADER,)

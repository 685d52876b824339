"""Named jobs over a folder of tables, one function per job.

Each job takes a ``SparkSession`` and ``data_dir``, a folder holding the input
tables as ``<table>.parquet`` (``credit_reports``, ``partners``,
``load_ledger``), plus its own parameters with defaults, and returns a lazy
``DataFrame``.  Month-level jobs default to :data:`DEFAULT_MONTH`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.plans import analytics as A
from reportcut.plans import batch as B
from reportcut.plans import consumers as CN
from reportcut.plans import deidentified as DI
from reportcut.plans import drift as DR
from reportcut.plans import erasure as ER
from reportcut.plans import histories as H
from reportcut.plans import latest as LT
from reportcut.plans import loads as LD
from reportcut.plans import portfolio as PF
from reportcut.plans import residences as RD
from reportcut.plans import risk as RK
from reportcut.plans import tables as TB
from reportcut.plans import vintages as VT
from reportcut.session import checkpoint_dir
from reportcut.sources import reports as SR
from reportcut.streaming import alerts as AL
from reportcut.streaming import reports as ST

# The month month-level jobs run on when none is given, and the default
# inclusive range of the range scan.
DEFAULT_YEAR = 2024
DEFAULT_MONTH = 2
DEFAULT_RANGE = ((2024, 1), (2024, 3))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.read_reports(spark, table_path(data_dir, "credit_reports"))


def screened_month(spark: SparkSession, data_dir: str, year: int, month: int, **keep: bool) -> DataFrame:
    return SR.full_reports(SR.scan_month(reports(spark, data_dir), year, month), **keep)


def typed_month_table(spark: SparkSession, data_dir: str, name: str, year: int, month: int) -> DataFrame:
    """One typed segment table of a month."""
    return TB.typed_table(screened_month(spark, data_dir, year, month), name)


def raw_month_table(spark: SparkSession, data_dir: str, name: str, year: int, month: int) -> DataFrame:
    """One raw segment table of a month, with batch-wide match keys."""
    return TB.raw_table(screened_month(spark, data_dir, year, month, keep_loaded_at=True), name)


def address_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw address table of a month: kept CA/FA/F2 segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "address", year, month)


def name_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw name table of a month: kept AK/FN segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "name", year, month)


def death_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw death table of a month: kept DT segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "death", year, month)


def employment_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw employment table of a month: kept ES/EF/E2 segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "employment", year, month)


def other_income_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw other income table of a month: kept OI segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "other_income", year, month)


def bankruptcy_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw bankruptcy table of a month: kept BP segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "bankruptcy", year, month)


def collection_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw collection table of a month: kept CO segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "collection", year, month)


def secured_loan_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw secured loan table of a month: kept FM segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "secured_loan", year, month)


def legal_item_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw legal item table of a month: kept LI segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "legal_item", year, month)


def foreclosure_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw foreclosure table of a month: kept FO segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "foreclosure", year, month)


def non_responsibility_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw non responsibility table of a month: kept NR segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "non_responsibility", year, month)


def marital_item_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw marital item table of a month: kept MI segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "marital_item", year, month)


def tax_lien_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw tax lien table of a month: kept TL segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "tax_lien", year, month)


def financial_counselor_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw financial counselor table of a month: kept FC segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "financial_counselor", year, month)


def garnishment_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw garnishment table of a month: kept GN segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "garnishment", year, month)


def trade_check_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw trade check table of a month: kept TC segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "trade_check", year, month)


def nonmember_trade_check_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw nonmember trade check table of a month: kept NT segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "nonmember_trade_check", year, month)


def chequing_saving_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw chequing saving table of a month: kept CS segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "chequing_saving", year, month)


def foreign_bureau_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw foreign bureau table of a month: kept FB/FI segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "foreign_bureau", year, month)


def inquries_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw inquries table of a month: kept IQ segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "inquries", year, month)


def local_special_service_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw local special service table of a month: kept LO segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "local_special_service", year, month)


def consumer_declaration_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw consumer declaration table of a month: kept CD segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "consumer_declaration", year, month)


def bureau_score_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw bureau score table of a month: kept BS segments as untrimmed strings."""
    return raw_month_table(spark, data_dir, "bureau_score", year, month)


def address_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed address table of a month: kept CA/FA/F2 segments with converted values."""
    return typed_month_table(spark, data_dir, "address", year, month)


def name_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed name table of a month: kept AK/FN segments with converted values."""
    return typed_month_table(spark, data_dir, "name", year, month)


def death_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed death table of a month: kept DT segments with converted values."""
    return typed_month_table(spark, data_dir, "death", year, month)


def employment_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed employment table of a month: kept ES/EF/E2 segments with converted values."""
    return typed_month_table(spark, data_dir, "employment", year, month)


def other_income_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed other income table of a month: kept OI segments with converted values."""
    return typed_month_table(spark, data_dir, "other_income", year, month)


def bankruptcy_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed bankruptcy table of a month: kept BP segments with converted values."""
    return typed_month_table(spark, data_dir, "bankruptcy", year, month)


def collection_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed collection table of a month: kept CO segments with converted values."""
    return typed_month_table(spark, data_dir, "collection", year, month)


def secured_loan_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed secured loan table of a month: kept FM segments with converted values."""
    return typed_month_table(spark, data_dir, "secured_loan", year, month)


def legal_item_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed legal item table of a month: kept LI segments with converted values."""
    return typed_month_table(spark, data_dir, "legal_item", year, month)


def marital_item_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed marital item table of a month: kept MI segments with converted values."""
    return typed_month_table(spark, data_dir, "marital_item", year, month)


def garnishment_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed garnishment table of a month: kept GN segments with converted values."""
    return typed_month_table(spark, data_dir, "garnishment", year, month)


def trade_check_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed trade check table of a month: kept TC segments with converted values."""
    return typed_month_table(spark, data_dir, "trade_check", year, month)


def chequing_saving_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed chequing saving table of a month: kept CS segments with converted values."""
    return typed_month_table(spark, data_dir, "chequing_saving", year, month)


def foreign_bureau_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed foreign bureau table of a month: kept FI segments with converted values."""
    return typed_month_table(spark, data_dir, "foreign_bureau", year, month)


def inquries_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed inquries table of a month: kept IQ segments with converted values."""
    return typed_month_table(spark, data_dir, "inquries", year, month)


def locate_special_service_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed locate special service table of a month: kept LO segments with converted values."""
    return typed_month_table(spark, data_dir, "locate_special_service", year, month)


def consumer_declaration_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed consumer declaration table of a month: kept CD segments with converted values."""
    return typed_month_table(spark, data_dir, "consumer_declaration", year, month)


def bureau_score_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed bureau score table of a month: kept BS segments with converted values."""
    return typed_month_table(spark, data_dir, "bureau_score", year, month)


def scan_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Report rows whose file date falls in one calendar month, unchanged."""
    return SR.scan_month(reports(spark, data_dir), year, month)


def scan_month_range(
    spark: SparkSession,
    data_dir: str,
    begin: tuple[int, int] = DEFAULT_RANGE[0],
    end: tuple[int, int] | None = DEFAULT_RANGE[1],
) -> DataFrame:
    """Report rows from the first day of ``begin`` to the last day of ``end``."""
    return SR.scan_month_range(reports(spark, data_dir), begin, end)


def full_reports(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Screened report rows of a month with the body cut from the first FULL."""
    return screened_month(spark, data_dir, year, month)


def sample_reports(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, n: int = 20
) -> DataFrame:
    """The first ``n`` report rows of a month in batch order, before screening."""
    return SR.sample_reports(SR.scan_month(reports(spark, data_dir), year, month), n)


def screened_out_reports(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Report rows of a month that screening drops, with the reason."""
    return SR.screened_out_reports(SR.scan_month(reports(spark, data_dir), year, month))


def header_typed(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Typed header table of a month."""
    return TB.header_typed(screened_month(spark, data_dir, year, month))


def header_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Raw header table of a month with per-table hit counts and match-key lists."""
    return TB.header_raw(screened_month(spark, data_dir, year, month, keep_content=True, keep_loaded_at=True))


def segment_candidates(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Every marker hit of a month's screened reports, before keep rules."""
    return B.segment_candidates(screened_month(spark, data_dir, year, month))


def rejected_segments(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Typed segment candidates of a month rejected by their keep rule."""
    return B.rejected_segments(screened_month(spark, data_dir, year, month))


def header_join(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    table: str = "address",
    profile: str = L.RAW,
    key: str = "id",
) -> DataFrame:
    """Every report of a month with its rows of any one segment table."""
    screened = screened_month(spark, data_dir, year, month, keep_loaded_at=True)
    segment = TB.raw_table(screened, table) if profile == L.RAW else TB.typed_table(screened, table)
    return B.header_join(screened, segment, key)


def report_with_score(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Every screened report of a month with its typed score rows, if any."""
    return B.report_with_score(screened_month(spark, data_dir, year, month))


def report_with_trades(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Every screened report of a month with its typed trade lines."""
    return B.report_with_trades(screened_month(spark, data_dir, year, month))


def report_trade_summary(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Per report of a month: kept trade lines, amount totals, worst 90-day counter."""
    return B.report_trade_summary(screened_month(spark, data_dir, year, month))


def derogatory_summary_per_report(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Per screened report of a month: kept bankruptcy, collection, legal and garnishment rows."""
    return B.derogatory_summary_per_report(screened_month(spark, data_dir, year, month))


# ---------------------------------------------------------------------------
# Cross-month reports
# ---------------------------------------------------------------------------


def partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.read_partners(spark, table_path(data_dir, "partners"))


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.read_ledger(spark, table_path(data_dir, "load_ledger"))


def screened_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every screened report row, all months."""
    return SR.full_reports(reports(spark, data_dir))


def load_ledger_gaps(
    spark: SparkSession, data_dir: str, begin: tuple[int, int] = (2021, 1), end: tuple[int, int] = (2024, 9)
) -> DataFrame:
    """Months and target tables that the load ledger never records as finished."""
    return A.load_ledger_gaps(load_ledger(spark, data_dir), begin, end)


def partner_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pull volume per partner with directory name and industry."""
    return A.partner_month_volume(reports(spark, data_dir), partners(spark, data_dir))


def top_partners_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five partners pulling the most reports in each month."""
    return A.top_partners_by_month(reports(spark, data_dir))


def duplicate_report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids landed more than once, as copies or re-pulled versions."""
    return A.duplicate_report_ids(reports(spark, data_dir))


def pulls_outside_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pulls dated outside the pulling partner's subscription."""
    return A.pulls_outside_subscription(reports(spark, data_dir), partners(spark, data_dir))


def delinquency_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of kept trade lines with a 90-day delinquency."""
    return A.delinquency_by_month(screened_all(spark, data_dir))


def inquiries_by_partner_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inquiries by the inquiring member's industry."""
    return A.inquiries_by_partner_industry(screened_all(spark, data_dir), partners(spark, data_dir))


def reason_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each score reason code by its position."""
    return A.reason_code_frequency(screened_all(spark, data_dir))


def unknown_member_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member numbers in trades, inquiries and collections missing from the directory."""
    return A.unknown_member_numbers(screened_all(spark, data_dir), partners(spark, data_dir))


def repeat_pulls_per_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers pulled more than once: reports, partners and period."""
    return A.repeat_pulls_per_consumer(screened_all(spark, data_dir))


def score_change_between_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score change between each consumer's successive scored reports."""
    return A.score_change_between_pulls(screened_all(spark, data_dir))


def approx_distinct_consumers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct consumers per month."""
    return A.approx_distinct_consumers_by_month(screened_all(spark, data_dir))


def approx_score_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score deciles 1, 5 and 9 per month."""
    return A.approx_score_quantiles_by_month(screened_all(spark, data_dir))


def segment_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits found, kept and rejected per month and typed table."""
    return A.segment_quality_by_month(screened_all(spark, data_dir))


def ledger_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every profile, table and month in the load ledger."""
    return A.ledger_load_status(load_ledger(spark, data_dir))


def reload_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose typed load is stale or missing."""
    return A.reload_late_months(reports(spark, data_dir), load_ledger(spark, data_dir))


def monitored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.read_reports(spark, table_path(data_dir, "monitored_reports"))


def trade_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, past due and 90-day counter of each account across successive pulls."""
    return H.trade_line_history(monitored_reports(spark, data_dir))


def rating_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often accounts move from one payment rating to another between pulls."""
    return H.rating_roll_rates(monitored_reports(spark, data_dir))


def consumer_address_history(spark: SparkSession, data_dir: str, max_city_len: int = 4) -> DataFrame:
    """Every address known for a consumer, and when it was reported."""
    return H.consumer_address_history(monitored_reports(spark, data_dir), max_city_len)


def inquiry_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lender inquiries about a consumer in the 30 and 90 days before each pull."""
    return H.inquiry_velocity(all_reports(spark, data_dir))


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of all consumers, under periodic review or not."""
    return reports(spark, data_dir).unionByName(monitored_reports(spark, data_dir))


def inquiry_bursts(spark: SparkSession, data_dir: str, gap_days: int = 14) -> DataFrame:
    """Lender inquiries that follow one another closely, as one search for credit each."""
    return H.inquiry_bursts(all_reports(spark, data_dir), gap_days)


def shared_residences(spark: SparkSession, data_dir: str, max_city_len: int = 4) -> DataFrame:
    """Pairs of consumers who lived at the same address at the same time."""
    return RD.shared_residences(all_reports(spark, data_dir), max_city_len)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and consumers by month, industry and province, with subtotals."""
    return PF.portfolio_summary(screened_all(spark, data_dir), partners(spark, data_dir))


def account_arrears_risk(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """The risk of each account to fall further behind by the consumer's next report."""
    return RK.account_arrears_risk(monitored_reports(spark, data_dir), cutoff)


def credit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report with what a credit decision is modelled on."""
    return H.credit_attributes(reports(spark, data_dir))


def attribute_drift(spark: SparkSession, data_dir: str, first: str = "202101", last: str = "202112") -> DataFrame:
    """How far each credit attribute has moved in each month from a reference period."""
    return DR.attribute_drift(credit_attributes(spark, data_dir), first, last)


def deidentified_extract(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Consumers' credit attributes for analysts who may not know who they are."""
    return DI.deidentified_extract(reports(spark, data_dir), k)


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of accounts opened in the same year that has been 90 days late, by age."""
    return VT.vintage_curves(monitored_reports(spark, data_dir))


# ---------------------------------------------------------------------------
# Loads.  Without a destination, output goes to a new folder under the
# session's shared checkpoint folder.
# ---------------------------------------------------------------------------


def default_destination(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/reportcut-{job}-{uuid.uuid4().hex[:12]}"


def monthly_load_typed(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    destination: str | LD.Destination | None = None,
    tables: list[str] | None = None,
    header: bool = True,
) -> DataFrame:
    """Parse a month into the typed header and segment tables and write them."""
    dest = destination or default_destination(spark, "monthly-typed")
    return LD.load_typed(reports(spark, data_dir), dest, (year, month), None, tables, header)


def monthly_load_raw(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    destination: str | LD.Destination | None = None,
    tables: list[str] | None = None,
    header: bool = True,
) -> DataFrame:
    """Parse a month into the raw header and segment tables and write them."""
    dest = destination or default_destination(spark, "monthly-raw")
    return LD.load_raw(reports(spark, data_dir), dest, (year, month), None, tables, header)


def backfill_typed(
    spark: SparkSession,
    data_dir: str,
    begin: tuple[int, int] = (2021, 1),
    end: tuple[int, int] = (2024, 9),
    destination: str | LD.Destination | None = None,
) -> DataFrame:
    """Load the typed tables for every month of an inclusive range in one pass."""
    dest = destination or default_destination(spark, "backfill-typed")
    return LD.load_typed(reports(spark, data_dir), dest, begin, end)


def backfill_raw(
    spark: SparkSession,
    data_dir: str,
    begin: tuple[int, int] = (2021, 1),
    end: tuple[int, int] = (2024, 9),
    destination: str | LD.Destination | None = None,
    tables: list[str] | None = None,
    header: bool = True,
) -> DataFrame:
    """Load the raw tables for every month of an inclusive range in one pass."""
    dest = destination or default_destination(spark, "backfill-raw")
    return LD.load_raw(reports(spark, data_dir), dest, begin, end, tables, header)


def append_new_reports(
    spark: SparkSession,
    data_dir: str,
    destination: str | LD.Destination | None = None,
) -> DataFrame:
    """Append the reports that landed since each typed table's last load of their month."""
    dest = destination or default_destination(spark, "append")
    return LD.append_new_reports(reports(spark, data_dir), [load_ledger(spark, data_dir)], dest)


# The month and profile the resume job picks up by default: a load that
# stopped midway and was never finished.
RESUME_DEFAULT = (L.TYPED, 2024, 8)


def resume_load(
    spark: SparkSession,
    data_dir: str,
    profile: str = RESUME_DEFAULT[0],
    year: int = RESUME_DEFAULT[1],
    month: int = RESUME_DEFAULT[2],
    destination: str | LD.Destination | None = None,
) -> DataFrame:
    """Load only the targets of a month that the load ledger does not record as finished."""
    dest = destination or default_destination(spark, "resume")
    return LD.resume_load(reports(spark, data_dir), [load_ledger(spark, data_dir)], dest, profile, year, month)


def dry_run_sample(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    n: int = 20,
    profile: str = L.TYPED,
) -> DataFrame:
    """Parse the first n rows of a month into every table; count rows, write nothing."""
    return LD.dry_run_sample(reports(spark, data_dir), year, month, n, profile)


def upsert_latest_reports(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge all report versions into a header store where the latest landed version wins."""
    target = store or default_destination(spark, "latest-headers")
    return LT.upsert_latest_reports(reports(spark, data_dir), target)


def erase_consumers(
    spark: SparkSession,
    data_dir: str,
    destination: str | LD.Destination | None = None,
    consumers: DataFrame | None = None,
) -> DataFrame:
    """Erase persons from the stored typed tables: by default those whose death a report
    tells of, from tables that are first loaded with all reports."""
    if destination is None:
        destination = default_destination(spark, "erasure")
        landed = reports(spark, data_dir)
        first, last = landed.agg(F.min("file_date"), F.max("file_date")).first()
        if first is not None:
            LD.load_typed(landed, destination, (first.year, first.month), (last.year, last.month))
    if consumers is None:
        consumers = ER.deceased_consumers(spark, destination)
    return ER.erase_consumers(consumers, destination)


def consumer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids grouped into people by identity number or name and birth date."""
    return CN.consumer_identity_clusters(screened_all(spark, data_dir))


# ---------------------------------------------------------------------------
# Streams.  The report table's files are read as a file stream; sinks and
# checkpoints go to a new folder under the session's checkpoint folder unless
# given.
# ---------------------------------------------------------------------------


def report_stream_path(data_dir: str, name: str = "credit_reports") -> str:
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def stream_monthly_report_counts(spark: SparkSession, data_dir: str, workdir: str | None = None) -> DataFrame:
    """Streaming monthly counts with a seven-day lateness allowance."""
    work = workdir or default_destination(spark, "stream-counts")
    stream = ST.read_report_stream(spark, report_stream_path(data_dir))
    return ST.run_monthly_report_counts(stream, f"{work}/counts", f"{work}/_checkpoint")


def stream_dedupe_reports(spark: SparkSession, data_dir: str, workdir: str | None = None) -> DataFrame:
    """Streaming de-duplication of landed report rows."""
    work = workdir or default_destination(spark, "stream-dedupe")
    stream = ST.read_report_stream(spark, report_stream_path(data_dir))
    return ST.run_dedupe_reports(stream, f"{work}/reports", f"{work}/_checkpoint")


def stream_load_reports(spark: SparkSession, data_dir: str, workdir: str | None = None) -> DataFrame:
    """Streaming load of landed reports into the typed tables."""
    work = workdir or default_destination(spark, "stream-load")
    stream = ST.read_report_stream(spark, report_stream_path(data_dir))
    return ST.run_load_reports(stream, f"{work}/tables", f"{work}/_checkpoint")


def stream_arrears_alerts(spark: SparkSession, data_dir: str, workdir: str | None = None) -> DataFrame:
    """Alerts on accounts whose 90-day counter has risen, as monitored reports land."""
    work = workdir or default_destination(spark, "stream-alerts")
    stream = ST.read_report_stream(spark, report_stream_path(data_dir, "monitored_reports"))
    return AL.run_arrears_alerts(stream, f"{work}/alerts", f"{work}/_checkpoint")

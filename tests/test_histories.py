"""Histories of consumers and accounts against plain loops over the parsed tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from reportcut import jobs
from reportcut.plans import consumers as CN
from reportcut.plans import histories as H
from reportcut.plans import tables as TB
from reportcut.sources import reports as SR
from tests.compare import rows_of_spark


def latest_versions(spark, reports):
    """One row per report id, chosen in Python."""
    latest = {}
    for row in reports.collect():
        if row["id"] not in latest or row["loaded_at"] > latest[row["id"]]["loaded_at"]:
            latest[row["id"]] = row
    return SR.full_reports(spark.createDataFrame(list(latest.values()), reports.schema))


def consumer(sin: str | None) -> str | None:
    sin = (sin or "").strip(" ")
    return sin if len(sin) == 9 and sin.isascii() and sin.isdigit() else None


def consumers_of(screened) -> dict[str, str | None]:
    return {r["id"]: consumer(r["subjects_sin"]) for r in TB.header_typed(screened).collect()}


@pytest.fixture(scope="module")
def monitored(spark, sf0001):
    return jobs.monitored_reports(spark, sf0001)


@pytest.fixture(scope="module")
def accounts(spark, monitored):
    """Account to pull (date, id) to its trade lines in order."""
    screened = latest_versions(spark, monitored)
    who = consumers_of(screened)
    found = defaultdict(lambda: defaultdict(list))
    for r in sorted(TB.typed_table(screened, "trade_check").collect(), key=lambda r: r["order_in_segment"]):
        account = who[r["bus_ptnr"]], r["member_number"].strip(), r["account_number"].strip()
        if all(account):
            found[account][r["file_date"], r["bus_ptnr"]].append(r)
    return found


def test_trade_line_history(monitored, accounts):
    want = Counter(
        (*account, number, date, id_, r["order_in_segment"], r["balance"], r["past_due"], r["day_counter_90"])
        for account, pulls in accounts.items()
        for number, ((date, id_), lines) in enumerate(sorted(pulls.items()), 1)
        for r in lines
    )
    assert want and rows_of_spark(H.trade_line_history(monitored.unionByName(monitored))) == want


def test_rating_roll_rates(monitored, accounts):
    moves = Counter()
    for pulls in accounts.values():
        rates = [lines[0]["rate_code"] for _, lines in sorted(pulls.items())]
        moves.update(zip(rates, rates[1:]))
    total = Counter()
    for (start, _), n in moves.items():
        total[start] += n
    want = Counter((a, b, n, round(n / total[a], 9)) for (a, b), n in moves.items())
    assert rows_of_spark(H.rating_roll_rates(monitored.unionByName(monitored))) == want


def test_consumer_address_history(spark, monitored):
    screened = latest_versions(spark, monitored)
    who = consumers_of(screened)
    seen = defaultdict(set)
    names = ["street_number", "street_name_direction_apartment", "city", "province", "postal_code"]
    for r in TB.typed_table(screened, "address").collect():
        if who[r["bus_ptnr"]]:
            seen[who[r["bus_ptnr"]], *(r[c].strip().upper() for c in names)].add((r["file_date"], r["bus_ptnr"], r["segment_code"]))
    want = Counter()
    for address, rows in seen.items():
        dates = [d for d, _, _ in rows]
        current = max((d for d, _, code in rows if code == "CA"), default=None)
        want[(*address, min(dates), max(dates), current, len({i for _, i, _ in rows}))] += 1
    got = rows_of_spark(H.consumer_address_history(monitored))
    assert got == want
    longer = rows_of_spark(H.consumer_address_history(monitored, max_city_len=20))
    assert {r[:6] for r in got} <= {r[:6] for r in longer}


def test_inquiry_velocity(monitored):
    screened = SR.full_reports(monitored)
    pulls = {(consumer(r["subjects_sin"]), r["id"], r["file_date"]) for r in TB.header_typed(screened).collect()}
    pulls = {p for p in pulls if p[0]}
    owners = defaultdict(set)
    for sin, id_, date in pulls:
        owners[id_, date].add(sin)
    inquiries = defaultdict(set)
    for r in TB.typed_table(screened, "inquries").collect():
        for sin in owners[r["bus_ptnr"], r["file_date"]]:
            if r["date_inquiry"]:
                inquiries[sin].add((r["date_inquiry"], r["member_number"].strip()))
    want = Counter(
        (*p, *(sum(1 <= (p[2] - day).days <= most for day, _ in inquiries[p[0]]) for most in (30, 90))) for p in pulls
    )
    assert rows_of_spark(H.inquiry_velocity(monitored.unionByName(monitored))) == want


def test_credit_attributes(spark, sf0001):
    reports = jobs.reports(spark, sf0001)
    screened = latest_versions(spark, reports)
    dates = {r["id"]: r["file_date"] for r in TB.header_typed(screened).collect()}
    rows = {
        name: defaultdict(list)
        for name in ("bureau_score", "trade_check", "inquries", "bankruptcy", "collection", "legal_item", "garnishment")
    }
    for name, by_id in rows.items():
        for r in TB.typed_table(screened, name).collect():
            by_id[r["bus_ptnr"]].append(r)
    want = Counter()
    for id_, date in dates.items():
        trades = rows["trade_check"][id_]
        scores = sorted((r["order_in_segment"], r["product_score"]) for r in rows["bureau_score"][id_] if r["product_score"] is not None)
        balances = [r["balance"] for r in trades if r["balance"] is not None]
        limited = [r for r in trades if r["balance"] is not None and (r["high_credit"] or 0) > 0]
        opened = [r["date_opened"] for r in trades if r["date_opened"].strip()]
        ages = [(date.year - int(x[:4])) * 12 + date.month - int(x[4:]) for x in opened if x.isdigit() and 1 <= int(x[4:]) <= 12]
        want[
            id_,
            date,
            scores[0][1] if scores else None,
            len(trades),
            sum(balances) if balances else None,
            round(sum(r["balance"] for r in limited) / sum(r["high_credit"] for r in limited), 9) if limited else None,
            max((r["day_counter_90"] for r in trades if r["day_counter_90"] is not None), default=None),
            max((a for a in ages if a >= 0), default=None),
            sum(r["date_inquiry"] is not None and 0 <= (date - r["date_inquiry"]).days <= 365 for r in rows["inquries"][id_]),
            sum(len(rows[t][id_]) for t in H.DEROGATORY),
        ] += 1
    assert rows_of_spark(H.credit_attributes(reports.unionByName(reports))) == want


def test_long_chains_and_large_groups_are_one_cluster(spark):
    """300 ids in a chain of shared keys, and 300 that share one key."""
    chain = [(f"c{i:04d}", f"g{i + k}") for i in range(300) for k in (0, 1)]
    crowd = [(f"d{i:04d}", "all") for i in range(300)]
    labels = CN.connected_labels(spark.createDataFrame([*chain, *crowd, ("e", None)], "id string, grp string"))
    assert Counter(r["label"] for r in labels.collect()) == {"c0000": 300, "d0000": 300, "e": 1}

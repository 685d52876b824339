"""Drift, anonymous extracts and vintage curves against plain loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from reportcut import jobs
from reportcut.plans import deidentified as DI
from reportcut.plans import drift as DR
from reportcut.plans import histories as H
from reportcut.plans import vintages as VT
from tests.compare import rows_of_spark
from tests.reports_fixture import frame

ATTRIBUTES = ", ".join(f"{a} {'double' if a == 'utilization' else 'long'}" for a in DR.ATTRIBUTES)


def attribute_rows(spark, rows):
    return spark.createDataFrame([(f"R{i}", *r) for i, r in enumerate(rows)], f"id string, file_date date, {ATTRIBUTES}")


def psi(values, reference):
    """Of one attribute, with its own cuts."""
    known = sorted(v for v in reference if v is not None)
    cuts = {next(v for v in known if 10 * sum(w <= v for w in known) >= i * len(known)) for i in range(1, 10)} if known else set()

    def shares(rows):
        bins = Counter(None if v is None else sum(c < v for c in cuts) for v in rows)
        return lambda b: max(bins[b] / len(rows), 0.0001)

    p, q = shares(values), shares(reference)
    return sum((p(b) - q(b)) * math.log(p(b) / q(b)) for b in [None, *range(10)])


def test_drift(spark, sf0001):
    attributes = H.credit_attributes(jobs.reports(spark, sf0001))
    by_month = defaultdict(list)
    for r in attributes.collect():
        by_month[r["file_date"].strftime("%Y%m")].append(r)
    reference = [r for m, rows in by_month.items() if "202101" <= m <= "202112" for r in rows]
    got = {(r["attribute"], r["file_month"]): (r["reports"], r["psi"]) for r in DR.attribute_drift(attributes, "202101", "202112").collect()}
    assert reference and len(got) == len(by_month) * len(DR.ATTRIBUTES)
    for (name, month), (n, found) in got.items():
        rows = by_month[month]
        assert n == len(rows) and math.isclose(found, psi([r[name] for r in rows], [r[name] for r in reference]), abs_tol=1e-9)


def test_drift_from_a_month_to_itself_and_from_nothing(spark):
    day, later = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    rows = [(day, i % 3 or None, i, 5, i / 7, None, i, 0, 0) for i in range(40)] + [(later, 1, 100, 5, 0.5, 3, None, 0, 0)]
    attributes = attribute_rows(spark, rows)
    got = {(r["attribute"], r["file_month"]): r["psi"] for r in DR.attribute_drift(attributes, "202401", "202401").collect()}
    assert all(value == 0 for (_, month), value in got.items() if month == "202401")
    assert got["derogatories", "202402"] == 0 < got["worst_90", "202402"]
    assert DR.attribute_drift(attributes, "202301", "202312").count() == 0
    assert DR.attribute_drift(attributes.limit(0), "202401", "202401").count() == 0


def coarsened_in_python(people, k):
    levels = [lambda y, p: (y, y, p), None, None, lambda y, p: (None, None, None)]
    decade = lambda y: (None, None) if y is None else (y // 10 * 10, y // 10 * 10 + 9)
    levels[1], levels[2] = (lambda y, p: (*decade(y), p)), (lambda y, p: (*decade(y), None))
    left, shown = list(people), Counter()
    for level in levels:
        groups = defaultdict(list)
        for person in left:
            groups[level(*person)].append(person)
        shown.update({g: len(rows) for g, rows in groups.items() if len(rows) >= k})
        left = [person for rows in groups.values() if len(rows) < k for person in rows]
    return shown


def test_coarser_until_enough_share_it(spark):
    people = [(1980 + i % 13, "ON" if i % 3 else "QC") for i in range(60)] + [(None, "ON"), (None, None), (1950, None), (1999, "BC")]
    for k in (1, 2, 4, 5, 20, 65):
        got = DI.coarsened(spark.createDataFrame(people, "year int, province string"), k)
        assert rows_of_spark(got.select("birth_from", "birth_to", "province")) == coarsened_in_python(people, k)


def test_extract_shows_each_consumer_once(spark, sf0001):
    reports = jobs.reports(spark, sf0001)
    everyone = DI.deidentified_extract(reports.unionByName(reports), 1)
    consumers = H.current_only(H.report_bodies(reports).drop("mfile"), reports).where("subjects_sin is not null")
    assert everyone.count() == consumers.select("subjects_sin").distinct().count() > 0
    shared = Counter((r[0], r[1], r[2]) for r in DI.deidentified_extract(reports, 5).collect())
    assert shared and min(shared.values()) >= 5


def test_vintage_curves(spark, sf0001):
    monitored = jobs.monitored_reports(spark, sf0001)
    accounts = defaultdict(list)
    for r in H.account_lines(monitored, ["date_opened", "day_counter_90"]).collect():
        pulled = r["file_date"].year * 12 + r["file_date"].month
        text = r["date_opened"] or ""
        opened = int(text[:4]) * 12 + int(text[4:]) if len(text) == 6 and text.isdigit() and 1 <= int(text[4:]) <= 12 else None
        accounts[tuple(r[c] for c in H.ACCOUNT)].append((pulled, opened if opened and opened <= pulled else None, (r["day_counter_90"] or 0) >= 1))
    watched, late = Counter(), Counter()
    for rows in accounts.values():
        if any(o for _, o, _ in rows):
            opened = min(o for _, o, _ in rows if o)
            ages = [(pulled - opened, is_late) for pulled, _, is_late in rows if pulled >= opened]
            turned = min((a for a, is_late in ages if is_late), default=None)
            for age in range(min(ages)[0], max(ages)[0] + 1):
                key = f"{(opened - 1) // 12:04d}", age
                watched[key] += 1
                late[key] += turned is not None and turned <= age
    want = Counter((*key, n, late[key], round(late[key] / n, 9)) for key, n in watched.items())
    assert want and rows_of_spark(VT.vintage_curves(monitored.unionByName(monitored))) == want
    assert VT.vintage_curves(frame(spark, [])).count() == 0

"""Analyses that follow customers, products and loads, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.fixture_feed import FIRST_BATCH, feed_frame
from tillroll.operators import affinity, customers, restatement
from tillroll.operators.audits import Star
from tillroll.operators.explore import return_rates
from tillroll.operators.modelling import ModelRules
from tillroll.operators.repair import REPEATED, repair, with_broken_rules
from tillroll.operators.reports import sales_trend
from tillroll.plans.repair_run import repair_warehouse
from tillroll.schemas import SALES_TABLE, STAR_TABLES
from tillroll.session import new_run_dir
from tillroll.sources.warehouse import empty_star, read_star

AS_OF = dt.date(2025, 12, 31)


def _sales(spark, rows):
    """Facts from (order, product, customer, date, amount)."""
    schema = "order_id string, product_id string, customer_id string, sale_date date, total_sale_amount int"
    return spark.createDataFrame(rows, schema).withColumn("total_sale_amount", F.col("total_sale_amount").cast("decimal(10,2)"))


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_match_brute_force_with_and_without_large_orders(spark, block):
    chance = random.Random(3)
    orders = {f"o{i}": set(chance.sample(range(40), chance.choice([1, 2, 3, 12, 25]))) for i in range(30)}
    rows = [(o, f"p{p:02}", "c", AS_OF, None) for o, held in orders.items() for p in held]
    rows += [*rows[:20], ("o1", None, "c", AS_OF, None), (None, "p01", "c", AS_OF, None)]
    pairs = Counter(pair for held in orders.values() for pair in itertools.combinations(sorted(held), 2))
    found = affinity.product_affinity(_sales(spark, rows), block=block).collect()
    assert {(r.product_a, r.product_b): r.shared_orders for r in found} == {
        (f"p{a:02}", f"p{b:02}"): n for (a, b), n in pairs.items() if n > 1
    }
    one = found[0]
    a, b = (sum(int(p[1:]) in held for held in orders.values()) for p in (one.product_a, one.product_b))
    assert one.lift == pytest.approx(one.shared_orders * 30 / (a * b)) and one.confidence_a_to_b == one.shared_orders / a


def test_one_order_with_every_product_makes_no_table_of_all_pairs(spark, monkeypatch):
    """Most products meet in the large order only, so hardly any pairs are counted."""
    made = []
    pairs = affinity._pairs
    monkeypatch.setattr(affinity, "_pairs", lambda *a: made.append(pairs(*a)) or made[-1])
    rows = [("big", f"p{i}", "c", AS_OF, None) for i in range(3000)]
    rows += [(f"o{i // 2}", f"p{i}", "c", AS_OF, None) for i in range(3000)]
    assert affinity.product_affinity(_sales(spark, rows)).count() == 1500
    assert sum(p.count() for p in made) == 1500


def test_recommendations_match_brute_force_from_few_links_per_purchase(spark, monkeypatch):
    chance = random.Random(5)
    orders = {f"o{i:02}": sorted(chance.sample(range(30), 6)) for i in range(60)}
    rows = [(o, f"p{p:02}", f"c{int(o[1:]) % 40}", AS_OF, None) for o, held in orders.items() for p in held]
    made, candidates = [], affinity._candidates
    monkeypatch.setattr(affinity, "_candidates", lambda *a: made.append(candidates(*a)) or made[-1])
    found = affinity.product_recommendations(_sales(spark, rows), most=2).collect()
    score = {}
    for r in affinity.product_affinity(_sales(spark, rows)).collect():
        score |= {(r.product_a, r.product_b): r.confidence_a_to_b, (r.product_b, r.product_a): r.confidence_b_to_a}
    owned = {c: {r[1] for r in rows if r[2] == c} for c in {r[2] for r in rows}}
    expected = set()
    for c, held in owned.items():
        best = {b: max(s for (a, x), s in score.items() if x == b and a in held) for a, b in score if a in held and b not in held}
        expected |= {(c, i, p) for i, p in enumerate(sorted(best, key=lambda p: (-best[p], p))[:2], 1)}
    assert {(r.customer_id, r.position, r.product_id) for r in found} == expected
    every = sum(a in held for held in owned.values() for a, _ in score)
    assert made[0].count() <= sum(len(held) * (len(held) + 2) for held in owned.values()) < every


def test_customers_with_equal_values_score_alike(spark):
    day = lambda n: AS_OF - dt.timedelta(days=n)
    rows = [(f"o{i}", "p", f"c{i}", day(0 if i < 7 else i), 10 if i < 7 else i) for i in range(10)]
    found = {r.customer_id: r for r in customers.customer_segments(_sales(spark, rows)).collect()}
    # Seven customers share the latest day; three are worse, and 1 + 5 * 3 // 10 = 2.
    assert {found[f"c{i}"].recency_score for i in range(7)} == {2} and found["c9"].recency_score == 1
    assert {r.frequency_score for r in found.values()} == {1}
    assert {found[f"c{i}"].monetary_score for i in range(7)} == {2}
    assert customers.customer_segments(_sales(spark, [])).count() == 0


def test_months_without_sales_are_listed(spark):
    rows = [("a", "p", "c", dt.date(2023, 11, 5), 100), ("b", "p", "c", dt.date(2024, 2, 1), 50), ("b", "p", "d", dt.date(2024, 11, 9), 30)]
    found = sales_trend(_sales(spark, rows)).collect()
    assert [r.sale_month for r in found][:4] == ["2023-11", "2023-12", "2024-01", "2024-02"] and len(found) == 13
    assert [float(r.total_revenue) for r in found[:4]] == [100, 0, 0, 50]
    assert found[1].month_change_percentage == -100 and found[2].month_change_percentage is None
    assert found[-1].year_change_percentage == -70 and found[-1].revenue_year_to_date == 80
    assert sum(r.new_customers for r in found) == 2
    assert sales_trend(_sales(spark, [])).count() == 0


def test_going_back_to_an_earlier_place_begins_a_period(spark):
    schema = "CustomerID bigint, Country string, Region string, landed_at timestamp_ntz, source_file string, line_no bigint"
    at = lambda day: dt.datetime(2025, 1, day)
    lines = [
        (1, "India", "North", at(1), "a", 1), (1, "Uk", "South", at(1), "a", 2),  # the first line of a file counts
        (1, "Uk", "South", at(2), "b", 1), (1, "Uk", "South", at(3), "c", 1), (1, "India", "North", at(4), "d", 1),
        (2, "Uk", "West", at(2), "b", 2),
    ]
    known = spark.createDataFrame([("1", "", "", "", None, "India", "North", at(31))], empty_star(spark).customers.schema)
    found = customers.location_history(known, spark.createDataFrame(lines, schema)).orderBy("customer_id", "period_no").collect()
    assert [(r.customer_id, r.period_no, r.country, r.valid_from, r.valid_to) for r in found] == [
        ("1", 1, "India", at(31), at(2)), ("1", 2, "Uk", at(2), at(4)), ("1", 3, "India", at(4), None), ("2", 1, "Uk", at(2), None),
    ]


def test_a_file_delivered_again_changes_no_return_rate(spark):
    once = feed_frame(spark, FIRST_BATCH, "a.csv", dt.datetime(2025, 2, 1)).withColumn("ReturnFlag", F.col("line_no").cast("int") % 2)
    again = once.withColumn("source_file", F.lit("a_resent.csv"))
    rates = sorted(return_rates(once).collect())
    assert sorted(return_rates(once.unionByName(again)).collect()) == rates
    laptops = next(r for r in rates if r.product_id == "2499")
    assert (laptops.total_sales, laptops.returned_sales, float(laptops.returned_amount)) == (2, 1, 2985)


def test_rules_applied_to_their_own_output_move_nothing(spark, sf0001):
    star = read_star(spark, sf0001)
    rules = ModelRules(carriers=((" usa ", "Own Van", "Slow", "WH_Here"),), providers=(("WALLET", "Paytm"),), exact=False)
    new = {"shipping": restatement.restated_shipping(star.shipping, rules), "payments": restatement.restated_payments(star.payments, rules)}
    again = {"shipping": restatement.restated_shipping(new["shipping"], rules), "payments": restatement.restated_payments(new["payments"], rules)}
    moves = restatement.rule_change_impact(star.sales, new, again).collect()
    assert moves and all(r.old_value == r.new_value for r in moves)
    assert {r.new_value for r in moves} == {"Own Van", "UPS", "Paytm", "Cash_On_Delivery"}


def test_months_of_a_load_add_up(spark, sf0001):
    from tillroll.plans import jobs

    rows = jobs.load_reconciliation(spark, sf0001)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [sale_id") == 1  # merged once
    found = rows.collect()
    assert found and all(
        r.merged_amount == r.stored_amount - r.repeated_amount + r.inserted_amount + r.corrected_amount for r in found
    )


def test_a_repaired_warehouse_passes_its_audits_and_stays(spark, sf0001):
    output, second = new_run_dir(spark, "repaired"), new_run_dir(spark, "repaired")
    first = repair_warehouse(spark, sf0001, output, AS_OF)
    assert first.audits.violations.where("violations > 0").isEmpty()
    stored = read_star(spark, sf0001).sales
    assert first.star.sales.count() + first.set_aside.agg(F.sum("stored_rows")).first()[0] == stored.count()
    again = repair_warehouse(spark, output, second, AS_OF)
    assert again.set_aside.isEmpty()
    for name, table in first.star.by_name().items():
        assert sorted(map(str, table.collect())) == sorted(map(str, again.star.by_name()[name].collect())), name
    with pytest.raises(ValueError):
        repair_warehouse(spark, output, f"{output}/inside", AS_OF)


def test_every_broken_rule_of_a_fact_is_named(spark, sf0001):
    star = read_star(spark, sf0001)
    good = next(r for r in with_broken_rules(star, AS_OF).collect() if not r.broken_rules).asDict()
    del good["broken_rules"]
    changes = [
        {}, {}, {"quantity_ordered": good["quantity_ordered"] + 1}, {"sale_id": "x", "quantity_ordered": 0, "payment_id": None},
        {"sale_id": "y", "customer_id": "nobody", "sale_date": dt.date(2019, 12, 31)}, {"sale_id": "z", "sale_date": dt.date(2025, 5, 5)},
    ]
    facts = spark.createDataFrame([tuple((good | c).values()) for c in changes], SALES_TABLE.schema)
    found = repair(Star(**{**vars(star), "sales": facts}), AS_OF)
    assert sorted(r.sale_id for r in found.star.sales.collect()) == sorted([good["sale_id"], "z"])
    assert found.star.dates.where("date_actual = '2025-05-05' and month_name = 'May'").count() == 1
    aside = sorted((r.sale_id, r.quantity_ordered, sorted(r.broken_rules), r.stored_rows) for r in found.set_aside.collect())
    q = good["quantity_ordered"]
    assert aside == sorted([
        (good["sale_id"], q, [REPEATED], 1), (good["sale_id"], q + 1, [REPEATED], 1),
        ("x", 0, ["check:quantity_ordered_positive", "not_null:payment_id"], 1), ("y", q, ["date_range", "orphan_customer_id"], 1),
    ])


def test_changed_rows_bring_a_copy_up_to_date(spark, sf0001):
    from tillroll.plans import jobs

    listed = jobs.warehouse_changes(spark, sf0001).collect()
    assert len({(r.table_name, r.row_key) for r in listed}) == len(listed)
    old, new = jobs._star(spark, sf0001).by_name(), jobs._loaded_star(spark, sf0001).by_name()
    for spec in STAR_TABLES:
        changed = {r.row_key: r for r in listed if r.table_name == spec.name}
        before, after = ({}, {})
        for r in old[spec.name].collect():
            before.setdefault(str(r[spec.key]), []).append(r)
        for r in new[spec.name].collect():
            after[str(r[spec.key])] = r
        for key, row in after.items():
            stored = before.get(key, [])
            if stored == [row]:
                assert key not in changed
            else:
                differing = [c for c in spec.columns if any(s[c] != row[c] for s in stored)]
                assert changed[key].change == ("update" if stored else "insert")
                assert changed[key].changed_columns == (",".join(differing) if stored else None)
        assert set(changed) <= set(after)


def test_rows_are_sorted_once_to_compare_tables(spark):
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in SALES_TABLE.schema.fields[1:]]
    rows = spark.range(2).select(F.col("id").cast("string").alias("sale_id"), *others)
    plan = restatement.table_changes(rows, rows, SALES_TABLE)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("+- Sort [") == 1


def test_no_change_is_listed_after_loading_again(spark, sf0001):
    star = read_star(spark, sf0001)
    for spec in STAR_TABLES[:3]:
        rows = star.by_name()[spec.name]
        assert restatement.table_changes(rows, rows, spec).isEmpty()

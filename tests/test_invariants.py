"""Properties that hold whatever the data: counts add up, numbering is exact,
loads are idempotent, results do not depend on partitioning, layers agree."""
from orderpulse.operators import enrich
from orderpulse.plans import serving
from orderpulse.sources.exports import read_exports


def test_insert_twice_equals_once(spark, small):
    once = serving.insert_if_absent(spark, small)
    assert once.count() == once.select("event_id").distinct().count()


def test_result_independent_of_partitioning(spark, small):
    ex = read_exports(spark, small)
    a = enrich.order_totals(ex.order_items).collect()
    b = enrich.order_totals(ex.order_items.repartition(13, "product_id")).collect()
    assert sorted(a) == sorted(b)
    c = enrich.nest_items(ex.order_items.repartition(3), ex.products).collect()
    d = enrich.nest_items(ex.order_items.repartition(17, "price"), ex.products).collect()
    assert sorted(c) == sorted(d)

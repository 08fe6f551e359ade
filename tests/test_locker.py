from orrery.plans import locker as L


def test_two_builds_agree(spark, sf):
    assert L.final_mart_reconciliation(spark, sf).count() == 0


def test_final_rules_and_grain(spark, sf):
    fin = L.district_final_action(spark, sf)
    assert fin.count() == fin.select("district").distinct().count()
    assert fin.filter("tier = 1 and evidence = 'limited'").count() == 0
    assert L.locker_table_tests(spark, sf).filter("test_name like 'business:%'").count() == 0

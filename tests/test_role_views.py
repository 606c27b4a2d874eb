"""Views of every table for every role."""

from bankflow.operators import policies


def test_more_roles_than_one_word_holds(spark):
    # Made-up roles and customers: role i may see the customers that i divides.
    roles = [f"role {i}" if i % 2 else f" ROLE {i} " for i in range(1, 131)]
    pairs = [(role, f"c{j}") for i, role in enumerate(roles, 1) for j in range(1, 131) if j % i == 0] + [("none", None)]
    mapping = spark.createDataFrame(pairs * 2, "role_name string, customer_id string")
    rows = [(f"c{j}", None if j % 3 else 1.0) for j in range(1, 131)] * 2 + [(None, 5.0)]
    table = spark.createDataFrame(rows, "customer_id string, amount double")
    report = {r["role_name"]: r["visible_rows"] for r in
              policies.publish_role_views(spark, {"transactions": table}, mapping).collect()}
    assert report == {"none": 0} | {f"role {i}": 2 * (130 // i) for i in range(1, 131)}


def test_views_show_masked_values_only(spark):
    mapping = spark.createDataFrame([("Marketing ", "a"), ("marketing", "a"), ("audit", "a"), ("audit", "b")],
                                    "role_name string, customer_id string")
    table = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("c", 3.0)], "customer_id string, amount double")
    report = policies.publish_role_views(spark, {"transactions": table}, mapping)
    assert sorted(map(tuple, report.collect())) == [("audit", "transactions", 3, 0), ("marketing", "transactions", 2, 1)]
    marketing = spark.table(policies.view_name("transactions", "marketing"))
    assert marketing.columns == table.columns and marketing.count() == 2
    assert marketing.where("amount is not null").count() == 0
    assert spark.table(policies.view_name("transactions", "audit")).where("amount = 2").count() == 1
    assert policies.publish_role_views(spark, {"transactions": table}, mapping.limit(0)).count() == 0

"""Customer rings equal those found by a plain search over shared accounts and cards."""

from collections import defaultdict

from sparkmarts.plans import fraud
from sparkmarts.operators.rings import customer_rings, joined_groups, shared_means

COLUMNS = "customer_id string, account_id string, card_id string, transaction_id string, fraud_label int"


def plain_rings(rows):
    users, means = defaultdict(set), defaultdict(set)
    for r in rows:
        users[r[0]] |= {(kind, value) for kind, value in enumerate(r[1:3]) if value}
    for customer, used in users.items():
        for m in used:
            means[m].add(customer)
    out = {}
    for start in sorted(users):
        ring, todo = set(), [start]
        while todo and start not in out:
            customer = todo.pop()
            if customer not in ring:
                ring.add(customer)
                todo += [other for m in users[customer] for other in means.pop(m, ())]
        paid = {r[3] for r in rows if r[0] in ring}
        frauds = {r[3] for r in rows if r[0] in ring and r[4] == 1}
        out |= {c: (c, start, len(ring), len(paid), len(frauds)) for c in ring}
    return set(out.values())


def rings(spark, rows, folder):
    payments = spark.createDataFrame(rows, COLUMNS)

    def save(links, step):
        links.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    return [tuple(r) for r in customer_rings(payments, joined_groups(shared_means(payments), save)).collect()]


def test_long_chains_and_shared_accounts(spark, tmp_path):
    # Made-up payments: a chain of 60 customers, an account with 200 users, and customers without links.
    chain = [(f"c{(k * 37) % 60:03}", f"a{k + side}", None, f"t{k}", k % 7 == 0 and 1 or None) for k in range(60) for side in (0, 1)]
    shared = [(f"s{k}", "all", "", f"u{k % 150}", 0) for k in range(200)]
    alone = [("é", None, None, "x", 1), ("é", "", "", "x", 0), ("", None, "a1x", "y", None), ("z", "a1x", None, "z", None)]
    rows = chain + shared + alone
    found = rings(spark, rows, tmp_path)
    assert len(found) == len(set(found)) and set(found) == plain_rings(rows)


def test_no_payments(spark, tmp_path):
    assert rings(spark, [], tmp_path) == []


def test_rings_of_the_payment_feed(spark, odd, sf001):
    for tables in (odd, sf001):
        rows = [tuple(r) for r in fraud.events(spark, tables).select("customer_id", "account_id", "card_id", "transaction_id", "fraud_label").collect()]
        found = [tuple(r) for r in fraud.payment_account_rings(spark, tables).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_rings(rows)

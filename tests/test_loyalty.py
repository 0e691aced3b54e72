"""Loyalty jobs against their DuckDB statements, on generated and odd feeds."""

from collections import Counter, defaultdict

import pytest

from plateflow.plans import loyalty
from plateflow.sources import Feeds
from tests.conftest import data_dir


def test_jobs_around_enrolment_follow_their_rules(spark):
    feeds = Feeds(spark, data_dir("odd"))
    menu = {r.product_id: r for r in feeds.menu.collect()}
    joined = {}
    for r in feeds.members.collect():
        if r.customer_id is not None and r.join_date is not None:
            joined[r.customer_id] = min(joined.get(r.customer_id, r.join_date), r.join_date)
    bought = defaultdict(list)
    for r in feeds.purchases.collect():
        if r.customer_id is not None:
            bought[r.customer_id].append((r.order_date, r.product_id))
    after, before, ranked = Counter(), Counter(), Counter()
    for customer, rows in bought.items():
        start = joined.get(customer)
        since = [d for d, _ in rows if start and d and d >= start]
        earlier = [d for d, _ in rows if start and d and d < start]
        known = [(d, menu[p]) for d, p in rows if p in menu]
        after.update((customer, d, m.product_name) for d, m in known if since and d == min(since))
        last = [m for d, m in known if earlier and d == max(earlier)]
        if last:
            before[customer, max(earlier), max(last, key=lambda m: m.product_id).product_name] += 1
        dates = [d for d, _ in known if start and d and d >= start]
        for d, m in known:
            member = bool(start and d and d >= start)
            ranked[customer, d, m.product_name, m.price, "Y" if member else "N", 1 + sum(x < d for x in dates) if member else None] += 1
    tables = feeds.purchases, feeds.menu, feeds.members
    assert Counter(map(tuple, loyalty.first_after_joining(*tables).collect())) == after
    assert Counter(map(tuple, loyalty.last_before_joining(*tables).collect())) == before
    assert Counter(map(tuple, loyalty.member_ranking(*tables).collect())) == ranked

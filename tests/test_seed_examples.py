"""The small worked example of the loyalty programme and the delivery kitchen,
with the answers each job must give on it."""

import datetime as dt

import pytest

from plateflow.plans import delivery, ingredients, kitchen, loyalty, pricing, ratings, volume
from plateflow.sources import SCHEMAS

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def shop(spark):
    sales = {"A": [("01-01", 1), ("01-01", 2), ("01-07", 2), ("01-10", 3), ("01-11", 3), ("01-11", 3)],
             "B": [("01-01", 2), ("01-02", 2), ("01-04", 1), ("01-11", 1), ("01-16", 3), ("02-01", 3)],
             "C": [("01-01", 3), ("01-01", 3), ("01-07", 3)]}
    rows = [(c, D.fromisoformat(f"2021-{d}"), p) for c, items in sales.items() for d, p in items]
    purchases = spark.createDataFrame(rows, SCHEMAS["purchases"])
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)], SCHEMAS["menu"])
    members = spark.createDataFrame([("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))], SCHEMAS["members"])
    return purchases, menu, members


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_loyalty_answers(shop):
    purchases, menu, members = shop
    assert as_map(loyalty.customer_spend(purchases, menu), "customer_id", "total_amount") == {
        "A": 76, "B": 74, "C": 36}
    assert as_map(loyalty.visit_days(purchases), "customer_id", "number_of_days") == {"A": 4, "B": 6, "C": 2}
    opening = sorted(tuple(r) for r in loyalty.opening_day_items(purchases, menu).collect())
    assert opening == [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen"), ("C", "ramen")]
    assert as_map(loyalty.first_item(purchases, menu), "customer_id", "product_name") == {
        "A": "sushi", "B": "curry", "C": "ramen"}
    assert [tuple(r) for r in loyalty.best_seller(purchases, menu).collect()] == [(3, "ramen", 8)]
    fav = {r.customer_id: (r.product_name, r.order_count) for r in loyalty.favourite_item(purchases, menu).collect()}
    assert fav == {"A": ("ramen", 3), "B": ("sushi", 2), "C": ("ramen", 3)}
    assert as_map(loyalty.first_after_joining(purchases, menu, members), "customer_id", "product_name") == {
        "A": "curry", "B": "sushi"}
    assert as_map(loyalty.last_before_joining(purchases, menu, members), "customer_id", "product_name") == {
        "A": "curry", "B": "sushi"}
    before = {r.customer_id: (r.total_items, r.amount)
              for r in loyalty.spend_before_joining(purchases, menu, members).collect()}
    assert before == {"A": (2, 25), "B": (3, 40)}
    pts = loyalty.loyalty_points(purchases, menu, members, bonus_product="sushi")
    assert as_map(pts, "customer_id", "total_points") == {"A": 860, "B": 940}
    promo = loyalty.promo_points(purchases, menu, members, bonus_product="sushi")
    assert as_map(promo, "customer_id", "total_points") == {"A": 1370, "B": 820}


def test_ledger_and_ranking(shop):
    purchases, menu, members = shop
    ranked = loyalty.member_ranking(purchases, menu, members).collect()
    assert len(ranked) == 15
    flags = {c: "".join(r.member for r in sorted((r for r in ranked if r.customer_id == c),
                                                  key=lambda r: (r.order_date, r.product_name)))
             for c in "ABC"}
    assert flags == {"A": "NNYYYY", "B": "NNNYYY", "C": "NNN"}
    ranks = {c: sorted(r.ranking for r in ranked if r.customer_id == c and r.member == "Y") for c in "AB"}
    assert ranks == {"A": [1, 2, 3, 3], "B": [1, 2, 3]}
    assert sum(1 for r in ranked if r.ranking is None) == 8


def test_members_only_loyalty_rule(shop):
    purchases, menu, members = shop
    everyone = loyalty.loyalty_points_all_customers(purchases, menu, bonus_product="sushi")
    assert as_map(everyone, "customer_id", "total_points") == {"A": 860, "B": 940, "C": 360}


@pytest.fixture(scope="module")
def kitchen_feeds(spark):
    def day(m, d, h, mi, s):
        return T(2020, m, d, h, mi, s)
    orders = [
        (1, 101, day(1, 1, 18, 5, 2), [(1, "", "")]),
        (2, 101, day(1, 1, 19, 0, 52), [(1, "", "")]),
        (3, 102, day(1, 2, 23, 51, 23), [(1, "", ""), (2, "", None)]),
        (4, 103, day(1, 4, 13, 23, 46), [(1, "4", ""), (1, "4", ""), (2, "4", "")]),
        (5, 104, day(1, 8, 21, 0, 29), [(1, "null", "1")]),
        (6, 101, day(1, 8, 21, 3, 13), [(2, "null", "null")]),
        (7, 105, day(1, 8, 21, 20, 29), [(2, "null", "1")]),
        (8, 102, day(1, 9, 23, 54, 33), [(1, "null", "null")]),
        (9, 103, day(1, 10, 11, 22, 59), [(1, "4", "1, 5")]),
        (10, 104, day(1, 11, 18, 34, 49), [(1, "null", "null"), (1, "2, 6", "1, 4")]),
    ]
    lines = spark.createDataFrame(
        [(o, c, p, x, e, t) for o, c, t, items in orders for p, x, e in items], SCHEMAS["order_lines"])
    deliveries = spark.createDataFrame([
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null")], SCHEMAS["deliveries"])
    names = ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions", "Pepperoni",
             "Peppers", "Salami", "Tomatoes", "Tomato Sauce"]
    ingr = spark.createDataFrame(list(enumerate(names, start=1)), SCHEMAS["ingredients"])
    products = spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], SCHEMAS["products"])
    recipes = spark.createDataFrame([(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
                                    SCHEMAS["recipes"])
    couriers = spark.createDataFrame([(1, D(2021, 1, 1)), (2, D(2021, 1, 3)), (3, D(2021, 1, 8)),
                                      (4, D(2021, 1, 15))], SCHEMAS["couriers"])
    # The example's ratings, one per delivered order, with that order's courier and customer.
    rated = [(1, 1, 101, 5), (2, 1, 101, 4), (3, 1, 102, 5), (4, 2, 103, 3), (5, 3, 104, 4),
             (7, 2, 105, 5), (8, 2, 102, 4), (10, 1, 104, 5)]
    rates = spark.createDataFrame([(i, o, c, cu, r, None) for i, (o, c, cu, r) in enumerate(rated, start=1)],
                                  SCHEMAS["ratings"])
    return dict(lines=lines, deliveries=deliveries, ingredients=ingr, products=products, recipes=recipes,
                couriers=couriers, ratings=rates)


def test_volume_answers(kitchen_feeds):
    k = kitchen_feeds
    lines, dl, products = k["lines"], k["deliveries"], k["products"]
    assert volume.units_ordered(lines).first().units == 14
    assert volume.orders_placed(lines).first().total_orders == 10
    assert as_map(volume.deliveries_per_courier(dl), "courier_id", "orders") == {1: 4, 2: 3, 3: 1}
    assert as_map(volume.delivered_per_product(lines, dl, products), "product_name", "units") == {
        "Meatlovers": 9, "Vegetarian": 3}
    mix = {r.customer_id: (r.units_1, r.units_2) for r in volume.customer_product_mix(lines, (1, 2)).collect()}
    assert mix == {101: (2, 1), 102: (2, 1), 103: (3, 1), 104: (3, 0), 105: (0, 1)}
    assert [tuple(r) for r in volume.largest_delivery(lines, dl).collect()] == [(4, 3)]
    split = {r.customer_id: (r.unchanged, r.changed) for r in volume.customisation_split(lines, dl).collect()}
    assert split == {101: (2, 0), 102: (3, 0), 103: (0, 3), 104: (1, 2), 105: (0, 1)}
    assert volume.fully_customised(lines, dl).first().units == 1
    assert as_map(volume.volume_by_hour(lines), "hour_of_day", "units") == {
        11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}
    assert [tuple(r) for r in volume.volume_by_weekday(lines).collect()] == [
        ("Friday", 1), ("Saturday", 2), ("Thursday", 2), ("Wednesday", 5)]


def test_delivery_answers(kitchen_feeds):
    k = kitchen_feeds
    lines, dl = k["lines"], k["deliveries"]
    assert as_map(delivery.signup_cohorts(k["couriers"]), "signup_week", "couriers") == {1: 2, 2: 1, 3: 1}
    assert as_map(delivery.pickup_delay(lines, dl), "courier_id", "avg_time") == {1: 15, 2: 24, 3: 10}
    prep = {r.order_id: (r.units, r.time_prepare) for r in delivery.prep_time_per_order(lines, dl).collect()}
    assert prep == {1: (1, 10), 2: (1, 10), 5: (1, 10), 7: (1, 10), 8: (1, 21), 10: (2, 16),
                    3: (2, 21), 4: (3, 30)}
    assert [tuple(r) for r in delivery.prep_time_by_size(lines, dl).collect()] == [(1, 12), (2, 18), (3, 30)]
    assert as_map(delivery.customer_distance(lines, dl), "customer_id", "avg_distance") == {
        101: 20.0, 102: 16.73, 103: 23.4, 104: 10.0, 105: 25.0}
    assert delivery.duration_spread(dl).first().delivery_time_diff == 30.0
    assert as_map(delivery.delivery_speed(dl), "order_id", "avg_speed") == {
        1: 37.5, 2: 44.44, 3: 40.2, 4: 35.1, 5: 40.0, 7: 60.0, 8: 93.6, 10: 60.0}
    assert as_map(delivery.courier_success_rate(dl), "courier_id", "success_percentage") == {
        1: 100, 2: 75, 3: 50}
    assert as_map(delivery.pickup_delay_per_order(lines, dl), "courier_id", "avg_time") == {
        1: 14, 2: 20, 3: 10}


def test_ingredient_answers(kitchen_feeds):
    k = kitchen_feeds
    lines, ingr, products, recipes = k["lines"], k["ingredients"], k["products"], k["recipes"]
    std = as_map(ingredients.standard_ingredients(products, recipes, ingr), "product_id", "ingredients")
    assert std[1] == "Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami"
    assert std[2].endswith("Tomato Sauce, Tomatoes")
    assert [tuple(r) for r in ingredients.top_extra(lines, ingr).collect()] == [(1, "Bacon", 4)]
    assert [tuple(r) for r in ingredients.top_exclusion(lines, ingr).collect()] == [(4, "Cheese", 4)]
    numbered = kitchen.number_order_lines(lines)
    labels = {r.record_id: r.order_item for r in ingredients.line_labels(numbered, products, ingr).collect()}
    assert sorted(labels) == list(range(1, 15))
    assert labels[12] == "Meatlovers - Exclude Cheese - Extra Bacon, Chicken"
    # Order 10's lines tie on time; raw '2, 6' sorts before 'null', so the customised line comes first.
    assert labels[13] == "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"
    assert labels[14] == "Meatlovers"
    assert labels[1] == "Meatlovers"
    lists = {r.record_id: r.ingredient_list
             for r in ingredients.line_ingredients(numbered, products, recipes, ingr).collect()}
    assert sorted(lists) == list(range(1, 15))
    assert lists[13] == "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami"
    usage = as_map(ingredients.ingredient_usage(lines, recipes, ingr), "ingredient_name", "total_times")
    assert usage == {"Bacon": 13, "Mushrooms": 13, "Cheese": 11, "Chicken": 11, "Beef": 10, "Pepperoni": 10,
                     "Salami": 10, "BBQ Sauce": 9, "Onions": 4, "Peppers": 4, "Tomatoes": 4, "Tomato Sauce": 4}
    exact = as_map(ingredients.ingredient_usage_delivered(lines, k["deliveries"], products, recipes, ingr),
                   "ingredient_name", "total_times")
    assert exact == {"Bacon": 12, "Mushrooms": 11, "Cheese": 10, "Beef": 9, "Chicken": 9, "Pepperoni": 9,
                     "Salami": 9, "BBQ Sauce": 8, "Onions": 3, "Peppers": 3, "Tomatoes": 3, "Tomato Sauce": 3}


def test_record_ids_number_every_line(kitchen_feeds):
    ids = sorted(r.record_id for r in kitchen.number_order_lines(kitchen_feeds["lines"]).collect())
    assert ids == list(range(1, 15))


def test_pricing_answers(kitchen_feeds):
    k = kitchen_feeds
    lines, dl, products = k["lines"], k["deliveries"], k["products"]
    assert pricing.revenue(lines, dl, products).first().total_sales == 138
    assert pricing.revenue_with_extras(lines, dl, products, k["ingredients"]).first().total_sales == 142
    assert tuple(pricing.net_margin(lines, dl, products).first()) == (138, 43.56, 94.44)
    assert ratings.valid_ratings(k["ratings"]).count() == 8
    report = {r.order_id: r for r in pricing.delivery_report(k["ratings"], lines, dl).collect()}
    assert len(report) == 8 and report[4].pickup_minutes == 30 and report[4].units == 3
    assert report[8].avg_speed == 93.6
    products2, recipes2 = pricing.extend_catalogue(products, k["recipes"], k["ingredients"])
    view = {r.product_id: r for r in pricing.catalogue_view(products2, recipes2).collect()}
    assert len(view) == 3 and view[3].product_name == "Supreme"
    assert view[3].toppings == ", ".join(str(i) for i in range(1, 13))
    again, _ = pricing.extend_catalogue(products2, recipes2, k["ingredients"])
    assert again.count() == 3


def test_member_visit_frequency(shop):
    purchases, _, members = shop
    got = {r.customer_id: tuple(r)[2:] for r in loyalty.member_visit_frequency(purchases, members).collect()}
    # A: one visit before enrolment, then 01-07, 01-10, 01-11; B: 01-01, 01-02, 01-04 then 01-11, 01-16, 02-01.
    assert got == {"A": (1, None, 3, 2.0), "B": (3, 1.5, 3, 10.5)}


def test_courier_hourly_load(kitchen_feeds):
    rows = delivery.courier_hourly_load(kitchen_feeds["deliveries"]).collect()
    assert {(r.courier_id, r.hour_of_day): r.orders for r in rows} == {
        (1, 18): 2, (1, 19): 1, (1, 0): 1, (2, 13): 1, (2, 21): 1, (2, 0): 1, (3, 21): 1}


def test_weekly_ingredient_usage(kitchen_feeds):
    k = kitchen_feeds
    weekly = ingredients.weekly_ingredient_usage(
        k["lines"], k["deliveries"], k["products"], k["recipes"], k["ingredients"]).collect()
    assert {r.week for r in weekly} == {1, 2}
    first = {r.ingredient_name: r.quantity for r in weekly if r.week == 1}
    assert first["Bacon"] == 5 and first["Cheese"] == 4
    totals: dict[str, int] = {}
    for r in weekly:
        totals[r.ingredient_name] = totals.get(r.ingredient_name, 0) + r.quantity
    exact = as_map(ingredients.ingredient_usage_delivered(
        k["lines"], k["deliveries"], k["products"], k["recipes"], k["ingredients"]), "ingredient_name", "total_times")
    assert totals == exact


def test_courier_rating_trend(kitchen_feeds):
    k = kitchen_feeds
    got = {(r.courier_id, r.week): (r.ratings, round(r.avg_rating, 4))
           for r in ratings.courier_rating_trend(k["ratings"], k["deliveries"]).collect()}
    # Pickups of orders 1-4 fall in the first seven days of 2020, orders 5-10 in the second week.
    assert got == {(1, 1): (3, 4.6667), (1, 2): (1, 5.0), (2, 1): (1, 3.0), (2, 2): (2, 4.5), (3, 2): (1, 4.0)}


def test_lapsed_members(shop):
    purchases, menu, members = shop
    # The latest purchase is B's on 2021-02-01; A last came on 01-11, 21 days earlier.
    assert loyalty.lapsed_members(purchases, menu, members).count() == 0
    got = [tuple(r) for r in loyalty.lapsed_members(purchases, menu, members, quiet_days=20).collect()]
    assert got == [("A", D(2021, 1, 7), D(2021, 1, 11), 21, 76)]


def test_repeat_order_rate(kitchen_feeds):
    lines = kitchen_feeds["lines"]
    # Customers 101-104 order again within 30 days of their first order; 105 orders once.
    assert [tuple(r) for r in volume.repeat_order_rate(lines).collect()] == [(D(2020, 1, 1), 5, 4, 80.0)]
    # Within two days only 101 (orders 1 and 2 on 01-01) repeats; 104's second order is 2 days 21 hours later.
    assert [tuple(r) for r in volume.repeat_order_rate(lines, days=2).collect()] == [(D(2020, 1, 1), 5, 1, 20.0)]


def test_courier_idle_gaps(kitchen_feeds):
    got = {r.courier_id: tuple(r)[1:] for r in delivery.courier_idle_gaps(kitchen_feeds["deliveries"]).collect()}
    # Courier 1 picks up on 01-01, 01-03 and 01-11; courier 2 on 01-04, 01-08 and 01-10; courier 3 only on 01-08.
    assert got == {1: (3, D(2020, 1, 1), D(2020, 1, 11), 8), 2: (3, D(2020, 1, 4), D(2020, 1, 10), 4),
                   3: (1, D(2020, 1, 8), D(2020, 1, 8), None)}


def test_product_attach_rate(kitchen_feeds):
    k = kitchen_feeds
    got = {r.product_name: tuple(r)[2:] for r in pricing.product_attach_rate(
        k["lines"], k["deliveries"], k["products"], k["ingredients"]).collect()}
    # Delivered Meatlovers: 9 units, extras on order 5 (one) and order 10's second line (two);
    # Vegetarian: 3 units, one extra on order 7.
    assert got == {"Meatlovers": (9, 2, 22.22, 0.33), "Vegetarian": (3, 1, 33.33, 0.33)}


def test_member_visit_spend(spark):
    purchases = spark.createDataFrame(
        [("a", D(2021, 1, 1), 1), ("a", D(2021, 1, 1), 2), ("a", D(2021, 1, 3), 1), ("a", D(2021, 1, 5), 2), ("a", None, 1),
         ("b", D(2021, 1, 2), 3), ("c", D(2021, 1, 2), 1), ("b", D(2021, 1, 2), 9)], "customer_id string, order_date date, product_id long")
    menu = spark.createDataFrame([(1, "x", 10), (2, "y", 15), (3, "z", None)], "product_id long, product_name string, price int")
    members = spark.createDataFrame([("a", D(2021, 1, 5)), ("a", D(2021, 2, 5)), ("b", D(2021, 1, 1)), ("c", None)], "customer_id string, join_date date")
    got = loyalty.member_visit_spend(purchases, menu, members).collect()
    assert sorted(map(tuple, got)) == [("a", 2, 1, 17.5, 15.0), ("b", 0, 1, None, 0.0)]


@pytest.fixture(scope="module")
def few_orders(spark):
    t = lambda month: T(2020, month, 2, 12)
    lines = spark.createDataFrame(
        [(1, 7, 1, None, "1, 2", t(1)), (1, 7, 99, None, None, t(1)), (2, 7, 2, None, "1,1", t(1)), (3, 8, 9, None, None, t(1)), (4, 8, 1, None, None, t(2))],
        "order_id long, customer_id long, product_id long, exclusions string, extras string, order_time timestamp_ntz")
    deliveries = spark.createDataFrame(
        [(1, 5, "2020-01-02 12:10:00", "10km", "30 minutes", None), (2, 5, "null", None, None, "Customer Cancellation"), (3, 5, "2020-01-02 12:40:00", "5", "0", ""),
         (4, None, None, None, None, " customer cancellation ")],
        "order_id long, courier_id long, pickup_time string, distance string, duration string, cancellation string")
    products = spark.createDataFrame([(1, "a"), (2, "b"), (9, "Supreme")], "product_id long, product_name string")
    return lines, deliveries, products


def test_cancellation_losses(few_orders):
    got = sorted(map(tuple, pricing.cancellation_losses(*few_orders).collect()))
    assert got == [(D(2020, 1, 1), "customer cancellation", 1, pytest.approx(1 / 3), 10), (D(2020, 2, 1), "customer cancellation", 1, 1.0, 12)]


def test_delivery_time_of_day(few_orders):
    assert [tuple(r) for r in delivery.delivery_time_of_day(few_orders[1]).collect()] == [(12, 2, 15.0, 20.0)]


def test_listed_prices_and_fees(spark, few_orders):
    prices = spark.createDataFrame([(9, 20)], "product_id long, price int")
    fees = spark.createDataFrame([(2, 3)], "ingredient_id long, fee int")
    ingredients = spark.createDataFrame([(1, "x"), (2, "y")], "ingredient_id long, ingredient_name string")
    assert pricing.revenue(*few_orders).first().total_sales == 22
    assert pricing.revenue(*few_orders, prices).first().total_sales == 32
    assert pricing.revenue_with_extras(*few_orders, ingredients).first().total_sales == 24
    assert pricing.revenue_with_extras(*few_orders, ingredients, prices=prices, fees=fees).first().total_sales == 36

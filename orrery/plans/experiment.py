"""The two-week membership-price experiment: user table, arm metrics, tests and segments.

Units are members enrolled in arm A or B. Every fact table is reduced to one
row per user before it meets the units, so joins never multiply rows, and
the arms are reduced to sufficient statistics before any test is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.events import payload, text_field
from ..functions.stats import pvalues_on_driver, t_row, z_row
from ..functions.strings import canon_label, norm_lower
from ..operators.experiment import levene_median, proportion_columns, welch_columns
from ..sources.layers import input_version, layer
from ..sources.sinks import publish, side_table
from ..sources.tables import read_table
from ..session import job_folder

WINDOW_START = "2026-01-15"
WINDOW_END = "2026-01-28"
# inquiry labels counted per user and the output column for each
INQUIRY_TYPES = {"refund": "refund_inquiries", "payment_receipt": "receipt_inquiries",
                 "auto_renewal_cancel": "renewal_inquiries", "service_use": "service_inquiries"}


def _ts(d: str):
    return F.lit(d).cast("timestamp_ntz")


def in_window(c: str, start: str = WINDOW_START, end: str = WINDOW_END):
    nxt = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return (F.col(c) >= _ts(start)) & (F.col(c) < nxt)


def units(members: DataFrame) -> DataFrame:
    arm = F.upper(F.trim("ab_group"))
    return (members.filter(F.col("ab_group").isNotNull()).withColumn("ab_group", arm)
            .filter(F.col("ab_group").isin("A", "B")).select("user_id", "ab_group", "gender", "birth_year"))


def successful_payments(payments: DataFrame) -> DataFrame:
    """Distinct payment rows with a successful status (trimmed, case-blind)."""
    return (payments.dropDuplicates().filter(norm_lower("status") == "success")
            .withColumn("plan", norm_lower("plan")))


def first_success_in_window(payments: DataFrame) -> DataFrame:
    """Per user: the earliest successful payment in the window (ties: lower payment_id)."""
    p = successful_payments(payments).filter(in_window("paid_at"))
    first = p.groupBy("user_id").agg(F.min(F.struct("paid_at", "payment_id", "plan", "amount")).alias("f"))
    return first.select("user_id", F.col("f.paid_at").alias("paid_at"), F.col("f.plan").alias("plan"),
                        F.coalesce(F.col("f.amount"), F.lit(0)).cast("long").alias("revenue"))


def window_events(app_events: DataFrame) -> DataFrame:
    return (app_events.filter(in_window("event_ts")).dropDuplicates(["event_id"])
            .withColumn("event_name", F.trim("event_name")))


def plan_activity(events: DataFrame) -> DataFrame:
    """Per user: subscribe page visits and plan clicks in the window."""
    plan = norm_lower(text_field(payload("props"), "plan"))
    e = events.filter(F.col("event_name").isin("subscribe_page_view", "subscribe_click"))
    return e.groupBy("user_id").agg(
        F.count_if(F.col("event_name") == "subscribe_page_view").alias("visits"),
        F.count_if((F.col("event_name") == "subscribe_click") & (plan == "monthly")).alias("monthly_clicks"),
        F.count_if((F.col("event_name") == "subscribe_click") & (plan == "yearly")).alias("yearly_clicks"),
        F.count_if(F.col("event_name") == "subscribe_click").alias("clicks"))


def inquiry_counts(inquiries: DataFrame) -> DataFrame:
    label = canon_label("inquiry_type")
    q = inquiries.filter(in_window("asked_at") & F.col("user_id").isNotNull())
    return q.groupBy("user_id").agg(*[F.count_if(label == k).alias(v) for k, v in INQUIRY_TYPES.items()])


def build_user_table(members, payments, subscriptions, inquiries, app_events) -> DataFrame:
    u = units(members)
    pay = first_success_in_window(payments)
    cancelled = subscriptions.groupBy("user_id").agg(F.bool_or(F.col("unsubscribed_on").isNotNull()).alias("_unsub"))
    d = (u.join(plan_activity(window_events(app_events)), "user_id", "left")
         .join(pay, "user_id", "left").join(cancelled, "user_id", "left")
         .join(inquiry_counts(inquiries), "user_id", "left"))
    converted = F.col("paid_at").isNotNull()
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return d.select(
        "user_id", "ab_group", "gender", "birth_year", z("visits"), z("monthly_clicks"), z("yearly_clicks"), z("clicks"),
        converted.alias("converted"), "plan", F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
        (converted & F.coalesce(F.col("_unsub"), F.lit(False))).alias("cancelled"),
        *[z(v) for v in INQUIRY_TYPES.values()], "paid_at")


class Experiment:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def t(self, name):
        return read_table(self.spark, self.root, name)

    @property
    def users(self) -> DataFrame:
        """The user table, written once per application and read back by every experiment query."""
        return layer(self.spark, self.root, input_version(self.spark, self.root), "experiment/users",
                     lambda: build_user_table(*map(self.t, ("members", "payments", "subscriptions", "inquiries",
                                                            "app_events"))))


USER_TABLE_COLS = ["user_id", "ab_group", "gender", "birth_year", "visits", "monthly_clicks", "yearly_clicks",
                   "converted", "plan", "revenue", "cancelled", "refund_inquiries", "receipt_inquiries",
                   "renewal_inquiries", "service_inquiries"]


def experiment_user_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per enrolled member with activity, conversion, revenue, cancellation and inquiries."""
    return publish(spark, "experiment_user_table", root, Experiment(spark, root).users.select(*USER_TABLE_COLS),
                   key=["user_id"])


USER_BASE_SQL = """
with u as (select user_id, upper(trim(ab_group)) as ab_group, gender, birth_year from members
           where ab_group is not null and upper(trim(ab_group)) in ('A', 'B')),
p as (select distinct * from payments),
s as (select user_id, paid_at, payment_id, lower(trim(plan)) as plan, coalesce(amount, 0) as amount from p
      where lower(trim(status)) = 'success' and paid_at >= timestamp '2026-01-15' and paid_at < timestamp '2026-01-29'),
f as (select user_id, plan, amount from (select *, row_number() over (partition by user_id order by paid_at, payment_id) r from s) where r = 1),
e as (select distinct on (event_id) user_id, trim(event_name) as name, case when json_valid(props) and json_type(props, '$.plan') = 'VARCHAR'
        then lower(trim(json_extract_string(props, '$.plan'))) end as plan
      from app_events where event_ts >= timestamp '2026-01-15' and event_ts < timestamp '2026-01-29'),
a as (select user_id, count(*) filter (where name = 'subscribe_page_view') as visits,
             count(*) filter (where name = 'subscribe_click' and plan = 'monthly') as monthly_clicks,
             count(*) filter (where name = 'subscribe_click' and plan = 'yearly') as yearly_clicks,
             count(*) filter (where name = 'subscribe_click') as clicks from e group by 1),
q as (select user_id, regexp_replace(lower(trim(inquiry_type)), '[\\s\\-]+', '_', 'g') as t from inquiries
      where asked_at >= timestamp '2026-01-15' and asked_at < timestamp '2026-01-29' and user_id is not null),
qc as (select user_id, count(*) filter (where t = 'refund') as refund_inquiries,
              count(*) filter (where t = 'payment_receipt') as receipt_inquiries,
              count(*) filter (where t = 'auto_renewal_cancel') as renewal_inquiries,
              count(*) filter (where t = 'service_use') as service_inquiries from q group by 1),
c as (select user_id, bool_or(unsubscribed_on is not null) as unsub from subscriptions group by 1)
select u.user_id, u.ab_group, u.gender, u.birth_year, coalesce(a.visits, 0) as visits,
       coalesce(a.monthly_clicks, 0) as monthly_clicks, coalesce(a.yearly_clicks, 0) as yearly_clicks,
       coalesce(a.clicks, 0) as clicks, f.user_id is not null as converted, f.plan, coalesce(f.amount, 0) as revenue,
       f.user_id is not null and coalesce(c.unsub, false) as cancelled,
       coalesce(qc.refund_inquiries, 0) as refund_inquiries, coalesce(qc.receipt_inquiries, 0) as receipt_inquiries,
       coalesce(qc.renewal_inquiries, 0) as renewal_inquiries, coalesce(qc.service_inquiries, 0) as service_inquiries
from u left join a using (user_id) left join f using (user_id) left join c using (user_id) left join qc using (user_id)
"""

EXPERIMENT_USER_TABLE_SQL = f"""
select user_id, ab_group, gender, birth_year, visits, monthly_clicks, yearly_clicks, converted, plan, revenue,
       cancelled, refund_inquiries, receipt_inquiries, renewal_inquiries, service_inquiries
from ({USER_BASE_SQL})
"""


def _div(a, b):
    return F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double"))


def arm_summary(users: DataFrame) -> DataFrame:
    """Per arm: counts and sums every rate and test needs."""
    refund = F.col("converted") & (F.col("refund_inquiries") > 0)
    rev = F.col("revenue").cast("double")
    clicks = F.col("clicks")
    return users.groupBy("ab_group").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("converted").alias("payers"),
        F.sum("revenue").cast("long").alias("revenue"),
        F.sum(rev * rev).alias("revenue_sq"),
        F.sum(F.when(F.col("converted"), rev)).alias("payer_revenue"),
        F.sum(F.when(F.col("converted"), rev * rev)).alias("payer_revenue_sq"),
        F.count_if(F.col("converted") & (F.col("plan") == "yearly")).alias("yearly_payers"),
        F.count_if(F.col("converted") & (F.col("plan") == "monthly")).alias("monthly_payers"),
        F.sum("visits").alias("visits"), F.sum(clicks).alias("clicks"),
        F.sum("yearly_clicks").alias("yearly_clicks"), F.sum("monthly_clicks").alias("monthly_clicks"),
        F.count_if("cancelled").alias("cancelled"), F.count_if(refund).alias("refund_inquirers"))


def experiment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per arm: ARPU, ARPPU, conversion overall and by plan, click rate, cancellation and refund rates."""
    s = arm_summary(Experiment(spark, root).users)
    c = F.col
    return s.select(
        "ab_group", c("users").cast("long"), c("payers").cast("long"), "revenue",
        _div(c("revenue"), c("users")).alias("arpu"), _div(c("revenue"), c("payers")).alias("arppu"),
        _div(c("payers"), c("users")).alias("conversion"),
        _div(c("yearly_payers"), c("users")).alias("yearly_conversion"),
        _div(c("monthly_payers"), c("users")).alias("monthly_conversion"),
        _div(c("clicks"), c("visits")).alias("click_rate"),
        _div(c("cancelled"), c("payers")).alias("cancel_rate"),
        _div(c("refund_inquirers"), c("payers")).alias("refund_rate"))


EXPERIMENT_METRICS_SQL = f"""
with t as ({USER_BASE_SQL})
select ab_group, count(*) as users, count(*) filter (where converted) as payers, sum(revenue) as revenue,
  sum(revenue) / nullif(count(*), 0) as arpu,
  sum(revenue) / nullif(count(*) filter (where converted), 0) as arppu,
  count(*) filter (where converted) / nullif(count(*), 0) as conversion,
  count(*) filter (where converted and plan = 'yearly') / nullif(count(*), 0) as yearly_conversion,
  count(*) filter (where converted and plan = 'monthly') / nullif(count(*), 0) as monthly_conversion,
  sum(clicks) / nullif(sum(visits), 0) as click_rate,
  count(*) filter (where cancelled) / nullif(count(*) filter (where converted), 0) as cancel_rate,
  count(*) filter (where converted and refund_inquiries > 0) / nullif(count(*) filter (where converted), 0) as refund_rate
from t group by ab_group
"""


def experiment_scorecard(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Ten metrics: A and B values, B − A, test statistic (A vs B), two-sided p, Levene p and verdict."""
    users = Experiment(spark, root).users
    s = arm_summary(users)
    wide = s.groupBy().pivot("ab_group", ["A", "B"]).agg(*[F.first(c).alias(c) for c in s.columns if c != "ab_group"])
    c = lambda arm, name: F.col(f"{arm}_{name}").cast("double")

    def mean_var(arm, n, total, sq):
        nn, t, q = c(arm, n), c(arm, total), c(arm, sq)
        m = t / nn
        v = (q - nn * m * m) / (nn - 1)
        return nn, m, v

    rows = []
    for metric, n, total, sq in [("arpu", "users", "revenue", "revenue_sq"),
                                 ("arppu", "payers", "payer_revenue", "payer_revenue_sq")]:
        na, ma, va = mean_var("A", n, total, sq)
        nb, mb, vb = mean_var("B", n, total, sq)
        t, dof = welch_columns(na, ma, va, nb, mb, vb)
        rows.append(F.struct(F.lit(metric).alias("metric"), ma.alias("a_value"), mb.alias("b_value"),
                             F.lit("welch_t").alias("test"), t.alias("statistic"), dof.alias("dof")))
    for metric, hits, trials in [("conversion", "payers", "users"), ("yearly_conversion", "yearly_payers", "users"),
                                 ("monthly_conversion", "monthly_payers", "users"),
                                 ("cancel_rate", "cancelled", "payers"), ("refund_rate", "refund_inquirers", "payers"),
                                 ("click_rate", "clicks", "visits"), ("yearly_click_rate", "yearly_clicks", "visits"),
                                 ("monthly_click_rate", "monthly_clicks", "visits")]:
        xa, na, xb, nb = c("A", hits), c("A", trials), c("B", hits), c("B", trials)
        z = proportion_columns(xa, na, xb, nb)
        rows.append(F.struct(F.lit(metric).alias("metric"), _div(xa, na).alias("a_value"), _div(xb, nb).alias("b_value"),
                             F.lit("two_proportion_z").alias("test"), z.alias("statistic"),
                             F.lit(None).cast("double").alias("dof")))
    card = wide.select(F.inline(F.array(*rows)))
    card = pvalues_on_driver(card, "p_value",
                             lambda d: t_row("statistic", "dof")(d) if d["test"] == "welch_t" else z_row("statistic")(d))
    lev_all = levene_median(users, "revenue", "ab_group").select(F.lit("arpu").alias("metric"), F.col("p_value").alias("levene_p"))
    lev_pay = levene_median(users.filter("converted"), "revenue", "ab_group").select(
        F.lit("arppu").alias("metric"), F.col("p_value").alias("levene_p"))
    card = card.join(lev_all.unionByName(lev_pay), "metric", "left")
    return card.select("metric", "a_value", "b_value", (F.col("b_value") - F.col("a_value")).alias("diff"), "test",
                       "statistic", "p_value", "levene_p",
                       F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"))


def experiment_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per arm and day: visits, clicks, new subscribers and click rate, with weekly means of daily rates."""
    ex = Experiment(spark, root)
    users = ex.users.select("user_id", "ab_group", "converted", "plan", "paid_at")
    ev = window_events(ex.t("app_events")).filter(
        F.col("event_name").isin("subscribe_page_view", "subscribe_click")).join(users.select("user_id", "ab_group"), "user_id")
    plan = norm_lower(text_field(payload("props"), "plan"))
    is_click = F.col("event_name") == "subscribe_click"
    daily_ev = ev.groupBy("ab_group", F.to_date("event_ts").alias("day")).agg(
        F.count_if(F.col("event_name") == "subscribe_page_view").alias("visits"),
        F.count_if(is_click).alias("clicks"),
        F.count_if(is_click & (plan == "yearly")).alias("yearly_clicks"),
        F.count_if(is_click & (plan == "monthly")).alias("monthly_clicks"))
    subs = users.filter("converted").groupBy("ab_group", F.to_date("paid_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_subscribers"),
        F.count_if(F.col("plan") == "yearly").alias("yearly_subscribers"),
        F.count_if(F.col("plan") == "monthly").alias("monthly_subscribers"))
    arms = ex.spark.createDataFrame([("A",), ("B",)], "ab_group string")
    grid = arms.select("ab_group", F.explode(F.sequence(F.lit(WINDOW_START).cast("date"),
                                                        F.lit(WINDOW_END).cast("date"))).alias("day"))
    d = grid.join(daily_ev, ["ab_group", "day"], "left").join(subs, ["ab_group", "day"], "left")
    z = lambda n: F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
    d = d.select("ab_group", "day", z("visits"), z("clicks"), z("yearly_clicks"), z("monthly_clicks"),
                 z("new_subscribers"), z("yearly_subscribers"), z("monthly_subscribers"))
    week = F.when(F.datediff("day", F.lit(WINDOW_START).cast("date")) < 7, 1).otherwise(2)
    d = d.withColumn("week", week.cast("int")).withColumn("click_rate", _div(F.col("clicks"), F.col("visits")))
    w = Window.partitionBy("ab_group", "week")
    return d.withColumn("week_mean_click_rate", F.avg("click_rate").over(w)).select(
        "ab_group", "day", "week", "visits", "clicks", "yearly_clicks", "monthly_clicks", "new_subscribers",
        "yearly_subscribers", "monthly_subscribers", "click_rate", "week_mean_click_rate")


def experiment_segments(spark: SparkSession, root: str) -> DataFrame:
    """Arm metrics by gender, age band and device; a user counts once per device used."""
    ex = Experiment(spark, root)
    users = ex.users
    g = norm_lower("gender")
    gender = F.when(g.isin("f", "female"), "F").when(g.isin("m", "male"), "M").otherwise("unknown")
    age = F.when(F.col("birth_year") >= 1920, F.lit(2026) - F.col("birth_year"))
    band = (F.when(age.isNull(), "unknown").when(age <= 19, "under_20").when(age <= 29, "20s")
            .when(age <= 39, "30s").when(age <= 49, "40s").otherwise("50_plus"))
    devices = (window_events(ex.t("app_events")).filter(F.col("user_id").isNotNull())
               .select("user_id", norm_lower("platform").alias("segment")).distinct())
    base = users.select("user_id", "ab_group", "converted", "plan", "revenue",
                        (F.col("converted") & (F.col("refund_inquiries") > 0)).alias("refund"))
    by_gender = base.join(users.select("user_id", gender.alias("segment")), "user_id").withColumn("dimension", F.lit("gender"))
    by_age = base.join(users.select("user_id", band.alias("segment")), "user_id").withColumn("dimension", F.lit("age_band"))
    by_dev = (base.join(devices, "user_id", "left").withColumn("segment", F.coalesce("segment", F.lit("none")))
              .withColumn("dimension", F.lit("device")))
    allseg = by_gender.unionByName(by_age).unionByName(by_dev)
    agg = allseg.groupBy("dimension", "segment", "ab_group").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("converted").alias("payers"),
        F.count_if(F.col("converted") & (F.col("plan") == "yearly")).alias("yearly"),
        F.sum("revenue").alias("revenue"), F.count_if("refund").alias("refunds"))
    return agg.select("dimension", "segment", "ab_group", F.col("users").cast("long"),
                      _div(F.col("payers"), F.col("users")).alias("conversion"),
                      _div(F.col("yearly"), F.col("users")).alias("yearly_conversion"),
                      _div(F.col("revenue"), F.col("users")).alias("arpu"),
                      _div(F.col("refunds"), F.col("payers")).alias("refund_rate"))


RISK_DIMENSIONS = ["plan", "signup_channel", "platform", "gender", "ab_group"]
PLAN_PRICES = {"monthly": 8900, "yearly": 89000}


def subscriber_dimensions(subscriptions: DataFrame, members: DataFrame) -> DataFrame:
    """Subscribers who are members, with their plan, start, cancellation and member dimensions."""
    subs = subscriptions.select("user_id", norm_lower("plan").alias("plan"), "subscribed_on",
                                F.col("unsubscribed_on").isNotNull().alias("cancelled"))
    dims = [F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias(d) for d in RISK_DIMENSIONS]
    return (subs.join(members.select("user_id", *RISK_DIMENSIONS[1:]), "user_id")
            .select("user_id", "subscribed_on", "cancelled", *dims))


def by_dimension(subscribers: DataFrame) -> DataFrame:
    """One row per subscriber and dimension."""
    return subscribers.select("user_id", "cancelled", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in RISK_DIMENSIONS])))


def cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber cancellation rate by plan, channel, platform, gender and arm, with lift over overall."""
    j = subscriber_dimensions(read_table(spark, root, "subscriptions"), read_table(spark, root, "members"))
    agg = by_dimension(j).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if("cancelled").alias("cancelled"))
    overall = j.agg((F.count_if("cancelled") / F.count(F.lit(1))).alias("r")).first()["r"]
    rate = _div(F.col("cancelled"), F.col("subscribers"))
    lift = F.try_divide(rate, F.lit(overall).cast("double")) if overall else F.lit(None).cast("double")
    return agg.select("dimension", "value", F.col("subscribers").cast("long"), F.col("cancelled").cast("long"),
                      rate.alias("cancel_rate"), lift.alias("lift"))


def cancellation_risk_stack(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation and expected loss per subscription month and number of risk conditions met.

    A condition is met in each dimension where people with the subscriber's
    value cancel more often than subscribers do overall.
    """
    j = subscriber_dimensions(read_table(spark, root, "subscriptions"), read_table(spark, root, "members"))
    every = j.agg(F.count(F.lit(1)).alias("n"), F.count_if("cancelled").alias("c")).first()
    long = by_dimension(j)
    # Compared as whole numbers, so equal rates are equal.
    risky = (long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if("cancelled").alias("c"))
             .filter(F.col("c") * F.lit(every["n"]) > F.col("n") * F.lit(every["c"])).select("dimension", "value"))
    met = long.join(risky, ["dimension", "value"]).groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("risk_count"))
    price = F.create_map(*[F.lit(x) for pair in PLAN_PRICES.items() for x in pair])
    users = j.join(met, "user_id", "left").select(
        "user_id", "cancelled", F.trunc("subscribed_on", "month").alias("month_start"),
        F.coalesce("risk_count", F.lit(0)).alias("risk_count"), F.coalesce(price[F.col("plan")], F.lit(0)).alias("price"))
    top = users.filter(~F.col("cancelled")).agg(F.max("risk_count")).first()[0]
    side_table(spark, "cancellation_risk_stack", root, "active_at_highest_risk",
               users.filter(~F.col("cancelled") & (F.col("risk_count") == F.lit(top))).select("user_id", "risk_count"))
    stack = users.groupBy("month_start", "risk_count").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if("cancelled").alias("cancelled"),
        F.sum("price").cast("long").alias("revenue"))
    same_risk = Window.partitionBy("risk_count")
    loss = F.sum("cancelled").over(same_risk) / F.sum("subscribers").over(same_risk)
    return stack.select("month_start", "risk_count", "subscribers", "cancelled",
                        (F.col("cancelled") / F.col("subscribers")).alias("cancel_rate"), "revenue",
                        (F.col("revenue") * loss).alias("expected_loss"))


CANCELLATION_RISK_STACK_SQL = """
with j as (select s.user_id, coalesce(lower(trim(s.plan)), 'unknown') as plan, s.unsubscribed_on is not null as cancelled,
                  cast(date_trunc('month', s.subscribed_on) as date) as month_start, coalesce(m.signup_channel, 'unknown') as c,
                  coalesce(m.platform, 'unknown') as p, coalesce(m.gender, 'unknown') as g, coalesce(m.ab_group, 'unknown') as a
           from subscriptions s join members m using (user_id)),
o as (select count(*) as n, count(*) filter (where cancelled) as k from j),
f as (select j.*, cast((count(*) filter (where cancelled) over (partition by plan) * o.n > count(*) over (partition by plan) * o.k) as integer)
  + cast((count(*) filter (where cancelled) over (partition by c) * o.n > count(*) over (partition by c) * o.k) as integer)
  + cast((count(*) filter (where cancelled) over (partition by p) * o.n > count(*) over (partition by p) * o.k) as integer)
  + cast((count(*) filter (where cancelled) over (partition by g) * o.n > count(*) over (partition by g) * o.k) as integer)
  + cast((count(*) filter (where cancelled) over (partition by a) * o.n > count(*) over (partition by a) * o.k) as integer) as risk_count
  from j, o),
r as (select risk_count, count(*) filter (where cancelled) / count(*) as rate from f group by 1)
select month_start, risk_count, count(*) as subscribers, count(*) filter (where cancelled) as cancelled,
       count(*) filter (where cancelled) / count(*) as cancel_rate,
       cast(sum(case plan when 'monthly' then 8900 when 'yearly' then 89000 else 0 end) as bigint) as revenue,
       sum(case plan when 'monthly' then 8900 when 'yearly' then 89000 else 0 end) * max(rate) as expected_loss
from f join r using (risk_count) group by 1, 2
"""


CANCELLATION_RATES_SQL = """
with j as (select s.user_id, lower(trim(s.plan)) as plan, s.unsubscribed_on is not null as cancelled,
                  m.signup_channel, m.platform, m.gender, m.ab_group
           from subscriptions s join members m using (user_id)),
l as (select 'plan' as dimension, coalesce(plan, 'unknown') as value, cancelled from j
      union all select 'signup_channel', coalesce(signup_channel, 'unknown'), cancelled from j
      union all select 'platform', coalesce(platform, 'unknown'), cancelled from j
      union all select 'gender', coalesce(gender, 'unknown'), cancelled from j
      union all select 'ab_group', coalesce(ab_group, 'unknown'), cancelled from j),
o as (select avg(case when cancelled then 1.0 else 0.0 end) as r from j)
select dimension, value, count(*) as subscribers, count(*) filter (where cancelled) as cancelled,
       count(*) filter (where cancelled) / count(*) as cancel_rate,
       (count(*) filter (where cancelled) / count(*)) / nullif(max(o.r), 0) as lift
from l, o group by dimension, value
"""


def subscription_state(members: DataFrame, payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Current subscription state per member from subscriptions and successful payments."""
    ok = successful_payments(payments).dropDuplicates(["payment_id"])
    pay = ok.groupBy("user_id").agg(
        F.max(F.struct("paid_at", "payment_id", "plan")).alias("_last"),
        F.min("paid_at").alias("_first"),
        F.sum(F.coalesce("amount", F.lit(0))).cast("long").alias("total_paid"))
    subs = subscriptions.select("user_id", norm_lower("plan").alias("s_plan"), "subscribed_on", "unsubscribed_on")
    j = subs.join(pay, "user_id", "full")
    status = (F.when(F.col("unsubscribed_on").isNotNull(), "cancelled")
              .when(F.col("subscribed_on").isNotNull(), "active").otherwise("payment_only"))
    return j.select(
        "user_id", F.coalesce("s_plan", F.col("_last.plan")).alias("plan"),
        F.coalesce(F.col("subscribed_on"), F.to_date("_first")).alias("subscribed_on"), "unsubscribed_on",
        status.alias("status"), F.col("_last.paid_at").alias("last_payment_at"),
        F.coalesce("total_paid", F.lit(0)).cast("long").alias("total_paid"))


def merge_rows(spark: SparkSession, folder: str, updates: DataFrame) -> DataFrame:
    """Add rows to the table of distinct rows kept under ``folder`` and return it.

    Each merge writes a new numbered version and reads it back, so a reader
    never sees a half-written one. A union of distinct rows is the same in any
    order of merges, and merging rows again changes nothing.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    versions = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
    merged = updates
    if versions:
        merged = spark.read.parquet(f"{folder}/v={max(versions)}").unionByName(updates)
    out = f"{folder}/v={max(versions, default=0) + 1}"
    merged.distinct().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merge_subscriptions(spark: SparkSession, folder: str, members: DataFrame, payments: DataFrame,
                        subscriptions: DataFrame) -> DataFrame:
    """State of every subscriber after adding a batch of payments and subscription rows to those merged before.

    Of several rows for one member the latest subscription counts, and its
    cancelled form over its active one, whichever batch came first.
    """
    paid = merge_rows(spark, f"{folder}/payments", payments)
    rows = merge_rows(spark, f"{folder}/subscriptions",
                      subscriptions.select("user_id", "subscribed_on", "unsubscribed_on", "plan"))
    latest = (rows.groupBy("user_id").agg(F.max(F.struct("subscribed_on", "unsubscribed_on", "plan")).alias("s"))
              .select("user_id", "s.*"))
    return subscription_state(members, paid, latest)


def subscription_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge payments and subscriptions into the current state, one row per member."""
    state = merge_subscriptions(spark, job_folder(spark, "subscription_state_upsert", root) + "/merged",
                                *(read_table(spark, root, n) for n in ("members", "payments", "subscriptions")))
    return publish(spark, "subscription_state_upsert", root, state, key=["user_id"], table="state")


SUBSCRIPTION_STATE_SQL = """
with ok as (select distinct on (payment_id) * from (select distinct * from payments) where lower(trim(status)) = 'success'),
p as (select user_id, arg_max(lower(trim(plan)), (paid_at, payment_id)) as last_plan, max(paid_at) as last_payment_at,
             min(paid_at) as first_paid, sum(coalesce(amount, 0)) as total_paid from ok group by 1),
s as (select user_id, lower(trim(plan)) as plan, subscribed_on, unsubscribed_on from subscriptions)
select coalesce(s.user_id, p.user_id) as user_id, coalesce(s.plan, p.last_plan) as plan,
       coalesce(s.subscribed_on, cast(p.first_paid as date)) as subscribed_on, s.unsubscribed_on,
       case when s.unsubscribed_on is not null then 'cancelled' when s.subscribed_on is not null then 'active'
            else 'payment_only' end as status,
       p.last_payment_at, cast(coalesce(p.total_paid, 0) as bigint) as total_paid
from s full join p using (user_id)
"""

"""Monthly measures of the job-application service: applications, operators, calls and SMS, offers,
operator work time and distinct applications per job board.

Each source table is scanned once: all filtered counts of a table come from one ``groupBy`` with
conditional aggregates, and the many distinct application counts are reduced to one row per
(month, application) with flag maxima before summing, instead of one ``count(DISTINCT)`` each.
Comparisons, groups and distinct counts fold case, as the service database's collation does.
Months come from the applications of students with a non-service course; other months are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.sources.tables import scan_table

JOB_BOARDS = {"glassdoor": "glassdoor", "indeed": "indeed", "monster": "monster", "zip": "ziprecruiter",
              "dice": "dice"}  # output prefix -> job board name
MISSED_STATUSES = ["busy", "no-answer", "failed"]
PRICE_EASY, PRICE_COMPANY = 0.3, 0.47
SERVICE_LABEL = "jas"
TEST_OPERATORS = ("test", "operator")  # accounts for trials; name further ones in the call


def _month(c: str) -> Column:
    return F.date_format(F.trunc(F.col(c), "month"), "yyyy-MM-01")


def _folded(c: str) -> Column:
    return F.lower(F.col(c))


def service_kpis_monthly(jas_users: DataFrame, user_courses: DataFrame, courses: DataFrame, course_labels: DataFrame,
                         jas_accounts: DataFrame, applies: DataFrame, operators: DataFrame, phone_events: DataFrame,
                         job_offers: DataFrame, work_minutes: DataFrame, excluded_operators: list[str]) -> DataFrame:
    """One row per month (``dt`` as ``yyyy-MM-01`` text) of the service measures and the two prices.

    Inputs: ``jas_users`` (id), ``user_courses`` (userId, courseId), ``courses`` (id, learningArea),
    ``course_labels`` (id, labelName), ``jas_accounts`` (id, jasUserId), ``applies`` (id, createdAt,
    jasAccountId, operatorId, jobName, applyCompany, jobboard, isEasy), ``operators`` (id, name),
    ``phone_events`` (createdAt, type, status, duration), ``job_offers`` (DATE, isByJas),
    ``work_minutes`` (createdAt, isActive). ``excluded_operators`` are operator names left out.
    """
    a = applies.withColumn("dt", _month("createdAt"))

    labelled = (user_courses.join(courses.select(F.col("id").alias("courseId"), "learningArea"), "courseId")
                .join(course_labels.select(F.col("id").alias("learningArea"), "labelName"), "learningArea")
                .where(F.lower("labelName") != SERVICE_LABEL).select(F.col("userId").alias("jasUserId")).distinct())
    accounts = jas_accounts.join(labelled, "jasUserId").select(F.col("id").alias("jasAccountId"))
    users = jas_users.select(F.col("id").alias("jasUserId")).join(labelled, "jasUserId", "left_semi")
    accounts = accounts.join(jas_accounts.join(users, "jasUserId", "left_semi").select(F.col("id").alias("jasAccountId")),
                             "jasAccountId", "left_semi")
    spine = (a.join(accounts, "jasAccountId").where(F.col("dt").isNotNull()).groupBy("dt")
             .agg(F.count_distinct("jasAccountId").alias("students_jas")))

    excluded = [n.lower() for n in excluded_operators]
    ops = operators.where(~F.lower("name").isin(*excluded)).select(F.col("id").alias("operatorId"))
    by_operator = (a.join(ops, "operatorId").groupBy("dt")
                   .agg(F.count_distinct("operatorId").alias("jas_operators"), F.count(F.lit(1)).alias("total_applie")))

    dup_groups = (a.where(F.col("jobName").isNotNull())
                  .groupBy("dt", _folded("jobName").alias("j"), _folded("applyCompany").alias("c"))
                  .agg(F.count(F.lit(1)).alias("n")))
    duplicates = dup_groups.groupBy("dt").agg(F.count_if(F.col("n") > 1).alias("duplicate_applies")) \
        .where(F.col("duplicate_applies") > 0)
    companies = a.groupBy("dt").agg(F.count_distinct(_folded("applyCompany")).alias("unique_company"))

    easy, company = F.col("isEasy") == 1, F.col("isEasy") == 0
    flags = {"grand_total": F.lit(True), "easy": easy, "company": company}
    for prefix, board in JOB_BOARDS.items():
        on_board = _folded("jobboard") == board
        flags[f"{prefix}_1"] = on_board
        flags[f"{prefix}_2"] = on_board & easy
        flags[f"{prefix}_3"] = on_board & company
    per_apply = (a.where(F.col("id").isNotNull()).groupBy("dt", "id")
                 .agg(*[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(n) for n, c in flags.items()]))
    distinct_counts = per_apply.groupBy("dt").agg(*[F.sum(n).cast("bigint").alias(n) for n in flags])

    kind = F.upper("type")
    incoming = kind == "INCOMING_CALL"
    completed = F.lower("status") == "completed"
    calls = (phone_events.groupBy(_month("createdAt").alias("dt"))
             .agg(F.count_if(incoming).alias("all_students_total"),
                  F.count_if(kind == "INCOMING_SMS").alias("sms_incoming"),
                  F.count_if(kind == "OUTGOING_SMS").alias("sms_outgoing"),
                  F.count_if(incoming & F.lower("status").isin(*MISSED_STATUSES)).alias("all_students_missed"),
                  F.count_if(incoming & (F.col("duration") > 80)).alias("all_st_duration_over_80"),
                  F.count_if(incoming & completed & (F.col("duration") < 80)).alias("all_st_duration_below_80"),
                  F.count_if(incoming & completed & (F.col("duration") > 300)).alias("all_st_duration_over_300"),
                  F.round(F.avg("duration"), 4).alias("avg_duration")))
    offers = (job_offers.groupBy(_month("DATE").alias("dt"))
              .agg(F.count(F.lit(1)).alias("offers"), F.count_if(F.col("isByJas") == 1).alias("jas_offers_1"),
                   F.count_if(F.col("isByJas") != 1).alias("jas_offers_0")))
    work = (work_minutes.groupBy(_month("createdAt").alias("dt"))
            .agg(F.round(F.count(F.lit(1)) / 60, 4).alias("running_time"),
                 F.round(F.sum("isActive") / 60, 4).alias("working_time")))

    out = spine
    for part in (by_operator, duplicates, companies, calls, offers, work, distinct_counts):
        out = out.join(part, "dt", "left")
    measures = [c for c in out.columns if c != "dt"]
    out = out.select("dt", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in measures])
    order = (["dt", "students_jas", "jas_operators", "total_applie", "duplicate_applies", "unique_company",
              "all_students_total", "sms_incoming", "sms_outgoing", "all_students_missed", "all_st_duration_over_80",
              "all_st_duration_below_80", "all_st_duration_over_300", "offers", "jas_offers_1", "jas_offers_0",
              "running_time", "working_time", "avg_duration"] + list(flags))
    return out.select(*order, F.lit(PRICE_EASY).alias("price_easy"), F.lit(PRICE_COMPANY).alias("price_company"))


def service_kpis_monthly_job(spark: SparkSession, root: str, excluded_operators: tuple[str, ...] = TEST_OPERATORS) -> DataFrame:
    """The monthly measures from the landed activity records, whose accounts carry their users' course labels."""
    records = scan_table(spark, root, "activity_records")
    of = lambda kind, **columns: records.where(F.col("kind") == kind).select(*[F.col(c).alias(n) for n, c in columns.items()])
    number = lambda df, flag: df.withColumn(flag, F.col(flag).cast("int"))
    accounts = of("account", id="record_id", jasUserId="user_id", labels="course_labels")
    taken = accounts.select(F.col("jasUserId").alias("userId"), F.explode("labels").alias("courseId"))
    courses = taken.select(F.col("courseId").alias("id")).distinct()
    sent = number(of("application", id="record_id", createdAt="created_at", jasAccountId="account_id", operatorId="operator_id", name="operator_name",
                     jobName="job_name", applyCompany="company", jobboard="job_board", isEasy="is_easy"), "isEasy")
    return service_kpis_monthly(
        accounts.select(F.col("jasUserId").alias("id")).distinct(), taken, courses.withColumn("learningArea", F.col("id")),
        courses.withColumn("labelName", F.col("id")), accounts.drop("labels"), sent.drop("name"),
        sent.where(F.col("operatorId").isNotNull()).groupBy(F.col("operatorId").alias("id")).agg(F.min("name").alias("name")),
        of("phone_event", createdAt="created_at", type="type", status="status", duration="duration"),
        number(of("offer", DATE="offer_date", isByJas="is_by_service"), "isByJas"),
        number(of("work_minute", createdAt="created_at", isActive="is_active"), "isActive"), list(excluded_operators))

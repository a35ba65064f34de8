"""Doctor activity: monthly head counts, leaderboards, series and crosstabs.

A service line points at staff twice, as performer and as referrer. Instead of
scanning the lines once per role, the reports explode each line into one row
per role it plays and group by the role, so one scan serves every role.

Head counts are exact distinct counts. They are computed in two steps: one
flagged row per (group keys, patient), then a sum of the flags. The first
shuffle is keyed by the patient as well, so a doctor who performs a tenth of
all lines is spread over many tasks instead of landing in one.

The chat bot's windows are closed ranges from ``start`` 00:00 to ``end``
00:00, so the end day counts only at midnight; batch reports are half-open.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import (
    care_setting, class_label, full_name, in_closed_range, in_period, is_exam, is_lab_group, is_valid_code,
    month_label, month_start, series_label,
)
from hospark.operators import fill_grid, pivot_wide, rank_top_k
from hospark.session import materialize, run_dir
from hospark.sinks import write_report, write_split
from hospark.sources.tables import read_table

CATEGORIES = {name: (role, lab, marker) for name, role, lab, marker in config.LEADERBOARD_CATEGORIES}
ROLE_IDS = {"performer": "performer_id", "referrer": "referrer_id"}
EXPORT_COLUMNS = ["role", "staff_id", "doctor_name", "month", "outpatients", "inpatients", "year", "month_no"]
LEADERBOARD_COLUMNS = ["rank", "doctor_name", "staff_code", "outpatients", "inpatients", "total"]


# ---------------------------------------------------------------- building blocks

def distinct_counts(rows: DataFrame, keys: Sequence, entity: str, flags: dict[str, Column]) -> DataFrame:
    """Exact ``count(DISTINCT entity) FILTER (WHERE flag)`` for several flags in one pass.

    Rows are first reduced to one row per (keys, entity) holding whether any of
    its rows meets each flag; the flags are then summed per key. A null entity
    keeps its group alive but counts nowhere.
    """
    keys = list(keys)
    known = F.col(entity).isNotNull()
    per_entity = rows.groupBy(*keys, entity).agg(
        *[F.max((known & F.coalesce(cond, F.lit(False))).cast("int")).alias(name) for name, cond in flags.items()])
    return per_entity.groupBy(*keys).agg(*[F.sum(name).cast("long").alias(name) for name in flags])


def doctors(staff: DataFrame, codes=None) -> DataFrame:
    """Staff rows chosen by code, with their full name.

    ``codes`` is a list of codes, a DataFrame with a ``staff_code`` column (joined,
    not collected, so it may be large) or None for every staff row. A code held
    by two people gives both; an unknown code gives nothing.
    """
    chosen = staff
    if isinstance(codes, DataFrame):
        chosen = staff.join(codes.select("staff_code").distinct(), "staff_code", "left_semi")
    elif codes is not None:
        chosen = staff.filter(F.col("staff_code").isin(list(codes)))
    return chosen.select("staff_id", "staff_code", "specialty_id", full_name().alias("doctor_name"))


def coded_staff(staff: DataFrame) -> DataFrame:
    """Every staff code on file, as a code list covering all coded doctors."""
    return staff.filter(F.col("staff_code").isNotNull()).select("staff_code").distinct()


def role_rows(lines: DataFrame, roles: Sequence[str] = ("performer", "referrer")) -> DataFrame:
    """One row per (line, role it plays) with the role's ``staff_id``.

    Roles are 'performer', 'referrer' and 'lab_referrer' (the referrer of a line
    whose group is a laboratory group). Lines with no staff in a role drop out
    of that role only.
    """
    ids = {"performer": F.col("performer_id"), "referrer": F.col("referrer_id"),
           "lab_referrer": F.when(is_lab_group("service_group"), F.col("referrer_id"))}
    pairs = F.array(*[F.struct(F.lit(r).alias("role"), ids[r].alias("staff_id")) for r in roles])
    return (lines.withColumn("_role", F.explode(pairs))
            .select("*", F.col("_role.role").alias("role"), F.col("_role.staff_id").alias("staff_id"))
            .drop("_role").filter(F.col("staff_id").isNotNull()))


def _with_month_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("month")).withColumn("month_no", F.month("month"))


def monthly_role_counts(service_lines: DataFrame, staff: DataFrame, codes, roles: Sequence[str],
                        start=None, end=None) -> DataFrame:
    """Outpatient and inpatient head counts per role, doctor and month (closed range).

    Settings are the case-sensitive substrings 'Ayaktan' and 'Yatan' of the raw
    patient type; a month with only other types shows 0 and 0. Lines are kept
    for chosen doctors with a semi-join on the staff id and grouped by ids only;
    names are attached to the (small) result.
    """
    lines = service_lines.filter(in_closed_range("service_ts", start, end)).select(
        "service_ts", "patient_code", "patient_type", "service_group", "performer_id", "referrer_id")
    chosen = doctors(staff, codes)
    rows = role_rows(lines, roles).join(chosen.select("staff_id"), "staff_id", "left_semi")
    counts = distinct_counts(
        rows.withColumn("month", month_start("service_ts")),
        ["role", "staff_id", "month"], "patient_code",
        {"outpatients": F.col("patient_type").contains("Ayaktan"),
         "inpatients": F.col("patient_type").contains("Yatan")})
    named = counts.join(chosen.select("staff_id", "doctor_name"), "staff_id")
    return _with_month_parts(named).select(*EXPORT_COLUMNS)


# ---------------------------------------------------------------- monthly head counts

def doctor_monthly_patients(service_lines: DataFrame, staff: DataFrame, codes=None, role: str = "performer",
                            start=None, end=None) -> DataFrame:
    """Monthly outpatient and inpatient head counts of chosen doctors in one role."""
    if role not in ROLE_IDS:
        raise ValueError(f"role must be one of {sorted(ROLE_IDS)}")
    return monthly_role_counts(service_lines, staff, codes, [role], start, end).select(
        "role", "staff_id", "doctor_name", "month", "year", "month_no", "outpatients", "inpatients")


def doctor_monthly_lab_referrals(service_lines: DataFrame, staff: DataFrame, codes=None,
                                 start=None, end=None) -> DataFrame:
    """Monthly head counts of laboratory referrals of chosen doctors (role 'lab_referrer')."""
    return monthly_role_counts(service_lines, staff, codes, ["lab_referrer"], start, end).select(
        "role", "staff_id", "doctor_name", "month", "year", "month_no", "outpatients", "inpatients")


def doctor_activity_export(service_lines: DataFrame, staff: DataFrame, codes=None,
                           start=None, end=None) -> DataFrame:
    """Performer, referrer and lab-referrer monthly counts of chosen doctors, stacked, from one scan."""
    return monthly_role_counts(service_lines, staff, codes, ["performer", "referrer", "lab_referrer"], start, end)


def doctor_monthly_activity_all(service_lines: DataFrame, staff: DataFrame, start=None, end=None) -> DataFrame:
    """The export for every staff row: hospital-wide dashboards from one scan."""
    return doctor_activity_export(service_lines, staff, None, start, end)


def doctor_comparison(service_lines: DataFrame, staff: DataFrame, codes=None, start=None, end=None) -> DataFrame:
    """The six chart series (role x setting) of chosen doctors, month gaps left null.

    Per role, the months are those where any chosen doctor has a row, and the
    doctors are those with a row in that role; a doctor's missing month is null.
    """
    export = doctor_activity_export(service_lines, staff, codes, start, end)
    long = export.select("role", "staff_id", "doctor_name", "month", F.explode(F.array(
        F.struct(F.lit("outpatient").alias("setting"), F.col("outpatients").alias("patients")),
        F.struct(F.lit("inpatient").alias("setting"), F.col("inpatients").alias("patients")))).alias("_s")
    ).select("role", F.col("_s.setting").alias("setting"), "month", "staff_id", "doctor_name",
             F.col("_s.patients").alias("patients"))
    grid = fill_grid(long, ["role", "setting"], "month", ["staff_id", "doctor_name"], "patients")
    total = F.sum("patients").over(Window.partitionBy("role", "setting", "staff_id"))
    return grid.select("role", "setting", "month", "staff_id", "doctor_name", "patients",
                       F.coalesce(total, F.lit(0)).cast("long").alias("series_total"))


# ---------------------------------------------------------------- one specialty

def specialty_activity(service_lines: DataFrame, staff: DataFrame, specialties: DataFrame, specialty_id: int,
                       start=None, end=None) -> DataFrame:
    """Registrations performed and referred per month, doctor name, raw type and group.

    A line counts for its performer and for its referrer when they belong to
    the specialty; namesakes merge because the report groups by name.
    """
    lines = service_lines.filter(in_closed_range("service_ts", start, end)).select(
        "service_ts", "visit_id", "patient_type", "service_group", "performer_id", "referrer_id")
    members = (staff.filter(F.col("specialty_id") == specialty_id)
               .join(specialties, "specialty_id", "left")
               .select("staff_id", full_name().alias("doctor_name"), "specialty_name"))
    rows = role_rows(lines).join(members, "staff_id").withColumn("month", month_start("service_ts"))
    counts = distinct_counts(rows, ["month", "doctor_name", "patient_type", "service_group", "specialty_name"],
                             "visit_id", {"performed": F.col("role") == "performer",
                                          "referred": F.col("role") == "referrer"})
    return counts.select("month", month_label("month").alias("month_label"), "doctor_name", "patient_type",
                         "service_group", "specialty_name", "performed", "referred")


def _category_lines(service_lines: DataFrame, category: str, start, end) -> tuple[DataFrame, str]:
    role, lab, marker = CATEGORIES[category]
    cond = in_closed_range("service_ts", start, end) & F.col("patient_type").contains(marker)
    if lab:
        cond = cond & is_lab_group("service_group")
    return service_lines.filter(cond), ROLE_IDS[role]


def leaderboard(service_lines: DataFrame, staff: DataFrame, category: str, specialty_id: int,
                start=None, end=None, k: int = config.TOP_K) -> DataFrame:
    """Top ``k`` staff codes of a specialty by distinct patients in one category.

    Groups are the raw staff code (null is a group). Ranks follow the head
    count, then the code; blank codes are removed after ranking, leaving gaps.
    The other setting's column is 0.
    """
    _, _, marker = CATEGORIES[category]
    lines, role_id = _category_lines(service_lines, category, start, end)
    members = staff.filter(F.col("specialty_id") == specialty_id).select(
        "staff_id", "staff_code", full_name().alias("doctor_name"))
    rows = lines.select(F.col(role_id).alias("staff_id"), "patient_code").join(members, "staff_id")
    groups = rows.groupBy("staff_code").agg(F.count_distinct("patient_code").alias("total"),
                                            F.max("doctor_name").alias("doctor_name"))
    top = rank_top_k(groups, [F.desc("total"), F.asc_nulls_last("staff_code")], k).filter(is_valid_code())
    zero = F.lit(0).cast("long")
    out, inp = (F.col("total"), zero) if marker == "Ayaktan" else (zero, F.col("total"))
    return top.select(F.col("rank").cast("int"), "doctor_name", "staff_code", out.alias("outpatients"),
                      inp.alias("inpatients"), F.col("total").cast("long"))


def _leaderboard_fn(category: str):
    def report(service_lines: DataFrame, staff: DataFrame, specialty_id: int, start=None, end=None,
               k: int = config.TOP_K) -> DataFrame:
        return leaderboard(service_lines, staff, category, specialty_id, start, end, k)
    report.__name__ = f"top_{category.replace('performer', 'performers').replace('referrer_', 'referrers_')}"
    report.__doc__ = f"Top {config.TOP_K} doctors of one specialty in the '{category}' leaderboard."
    return report


top_performers_outpatient = _leaderboard_fn("performer_outpatient")
top_performers_inpatient = _leaderboard_fn("performer_inpatient")
top_referrers_outpatient = _leaderboard_fn("referrer_outpatient")
top_referrers_inpatient = _leaderboard_fn("referrer_inpatient")
top_lab_referrers_outpatient = _leaderboard_fn("lab_referrer_outpatient")
top_lab_referrers_inpatient = _leaderboard_fn("lab_referrer_inpatient")


def window_bounds(as_of, days: int) -> tuple[dt.date, dt.date]:
    """The bot's trailing window: (as_of's date minus days, as_of's date); days
    other than 90, 180 and 365 fall back to 180."""
    if days not in config.LEADERBOARD_WINDOWS:
        days = config.DEFAULT_WINDOW
    end = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return end - dt.timedelta(days=days), end


def bot_leaderboard_request(service_lines: DataFrame, staff: DataFrame, category: str, specialty_id: int,
                            days: int, as_of) -> DataFrame:
    """What the chat bot shows for a category, specialty, window and request time."""
    start, end = window_bounds(as_of, days)
    board = leaderboard(service_lines, staff, category, specialty_id, start, end)
    return board.select(F.lit(start).alias("start_date"), F.lit(end).alias("end_date"), *LEADERBOARD_COLUMNS)


def leaderboards_all_specialties(service_lines: DataFrame, staff: DataFrame, as_of, ids=None,
                                 windows: Sequence[int] = config.LEADERBOARD_WINDOWS,
                                 k: int = config.TOP_K) -> DataFrame:
    """Every leaderboard the bot can show, for all specialties, windows and categories, in one job.

    One scan of the longest window: each line is exploded into the categories
    it belongs to, reduced to one row per (specialty, category, code, name,
    patient) with the patient's latest line, and only then fanned out to the
    windows that latest line falls in. Ranking is a per-group limit.
    """
    as_of = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    longest = max(windows)
    lines = service_lines.filter(in_closed_range("service_ts", as_of - dt.timedelta(days=longest), as_of)).select(
        "service_ts", "patient_code", "patient_type", "service_group", "performer_id", "referrer_id")
    members = staff.filter(F.col("specialty_id").isNotNull()).select(
        "staff_id", "staff_code", "specialty_id", full_name().alias("doctor_name"))
    if ids is not None:
        members = members.filter(F.col("specialty_id").isin(list(ids)))
    cats = []
    for name, role, lab, marker in config.LEADERBOARD_CATEGORIES:
        cond = (F.col("role") == role) & F.col("patient_type").contains(marker)
        if lab:
            cond = cond & is_lab_group("service_group")
        cats.append(F.when(cond, F.lit(name)))
    rows = (role_rows(lines).join(members, "staff_id")
            .withColumn("category", F.explode(F.filter(F.array(*cats), lambda c: c.isNotNull()))))
    latest = rows.groupBy("specialty_id", "category", "staff_code", "doctor_name", "patient_code").agg(
        F.max("service_ts").alias("latest"))
    starts = [F.struct(F.lit(w).alias("w"), F.lit(dt.datetime.combine(as_of - dt.timedelta(days=w), dt.time()))
                       .cast("timestamp_ntz").alias("s")) for w in sorted(windows)]
    fanned = (latest.withColumn("_w", F.explode(F.filter(F.array(*starts), lambda x: F.col("latest") >= x["s"])))
              .withColumn("window_days", F.col("_w.w")))
    groups = fanned.groupBy("specialty_id", "window_days", "category", "staff_code").agg(
        F.count_distinct("patient_code").alias("patients"), F.max("doctor_name").alias("doctor_name"))
    ranked = rank_top_k(groups, [F.desc("patients"), F.asc_nulls_last("staff_code")], k,
                        partition=["specialty_id", "window_days", "category"])
    return ranked.filter(is_valid_code()).select(
        F.col("specialty_id").cast("int"), F.col("window_days").cast("int"), "category",
        F.col("rank").cast("int"), "doctor_name", "staff_code", F.col("patients").cast("long"))


def specialty_series(service_lines: DataFrame, staff: DataFrame, specialties: DataFrame, specialty_id: int,
                     category: str = "all", start=None, end=None) -> DataFrame:
    """Monthly visits per doctor of one specialty per leaderboard category, zero-filled.

    Built from ``specialty_activity``: a row belongs to a category by
    case-insensitive type (and group for lab categories) with its metric above
    0; visits sum over groups and raw types, so a visit may count twice.
    """
    activity = specialty_activity(service_lines, staff, specialties, specialty_id, start, end)
    ptype = F.lower(F.col("patient_type"))
    members = []
    for name, role, lab, marker in config.LEADERBOARD_CATEGORIES:
        if category not in ("all", name):
            continue
        metric = F.col("performed") if role == "performer" else F.col("referred")
        cond = ptype.contains(marker.lower()) & (metric > 0)
        if lab:
            cond = cond & F.lower(F.col("service_group")).contains("lab")
        members.append(F.when(F.coalesce(cond, F.lit(False)),
                              F.struct(F.lit(name).alias("category"), metric.alias("visits"))))
    if not members:
        raise ValueError(f"unknown category {category!r}")
    cells = (activity.select("month", "doctor_name", F.explode(F.filter(F.array(*members), lambda m: m.isNotNull()))
                             .alias("_c"))
             .groupBy(F.col("_c.category").alias("category"), "month", "doctor_name")
             .agg(F.sum("_c.visits").cast("long").alias("visits")))
    grid = fill_grid(cells, ["category"], "month", ["doctor_name"], "visits", fill=0)
    total = F.sum("visits").over(Window.partitionBy("category", "doctor_name"))
    return grid.select("category", "month", "doctor_name", F.col("visits").cast("long"),
                       total.cast("long").alias("series_total"))


def top_doctor_trend(service_lines: DataFrame, staff: DataFrame, category: str, specialty_id: int,
                     start=None, end=None) -> DataFrame:
    """Monthly series of a leaderboard's winners, in that category's role, lab rule and setting.

    Winners are joined, not collected. Per winner staff row and month where any
    winner has a line in the role: the setting's head count, 0 when the winner
    has other lines that month, null when none.
    """
    role, lab, marker = CATEGORIES[category]
    board = leaderboard(service_lines, staff, category, specialty_id, start, end)
    winners = materialize(staff.join(board.select("staff_code"), "staff_code", "left_semi").select(
        "staff_id", "staff_code", full_name().alias("doctor_name")))
    cond = in_closed_range("service_ts", start, end)
    if lab:
        cond = cond & is_lab_group("service_group")
    lines = service_lines.filter(cond).select(F.col(ROLE_IDS[role]).alias("staff_id"), "service_ts",
                                              "patient_code", "patient_type")
    rows = lines.join(winners.select("staff_id"), "staff_id", "left_semi").withColumn("month", month_start("service_ts"))
    counts = distinct_counts(rows, ["staff_id", "month"], "patient_code",
                             {"patients": F.col("patient_type").contains(marker)})
    cells = counts.groupBy("staff_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "patients"))).alias("_cells"))
    # The winners are a handful of staff rows (the codes of one top-10 list), so
    # a window over all of them spreads the months seen to every winner.
    seen = F.array_sort(F.array_distinct(F.flatten(F.collect_list(
        F.coalesce(F.map_keys("_cells"), F.array().cast("array<date>"))).over(Window.partitionBy()))))
    grid = (winners.join(cells, "staff_id", "left").withColumn("_months", seen)
            .select("staff_id", "staff_code", "doctor_name", "_cells", F.explode("_months").alias("month"))
            .withColumn("patients", F.try_element_at("_cells", F.col("month"))))
    total = F.sum("patients").over(Window.partitionBy("staff_id"))
    return grid.select("month", "staff_id", "staff_code", "doctor_name", "patients",
                       F.coalesce(total, F.lit(0)).cast("long").alias("series_total"))


# ---------------------------------------------------------------- activity by class

def doctor_activity_by_class(service_lines: DataFrame, staff: DataFrame, specialties: DataFrame,
                             start=None, end=None) -> DataFrame:
    """Per month, care setting, patient class and doctor: patients, examined, lab referred.

    Referrer rows are kept only for lines whose group is exactly 'Laboratuvar'
    (other referrals would only add all-zero groups). Doctors need a staff row
    with a specialty present in the specialties table.
    """
    lines = service_lines.filter(in_period("service_ts", start, end)).select(
        "service_ts", "patient_code", "patient_type", "patient_class_id", "service_group", "service_code",
        "performer_id", "referrer_id")
    lines = lines.withColumn("referrer_id", F.when(F.col("service_group") == "Laboratuvar", F.col("referrer_id")))
    # Staff with the same code, specialty and name count as one doctor. Lines are grouped by the doctor's
    # number, and the texts join the finished counts. The staff list does not grow with the lines.
    doctor = ["staff_code", "specialty_name", "doctor_name"]
    known = (staff.join(specialties, "specialty_id")
             .select("staff_id", "staff_code", "specialty_name", full_name().alias("doctor_name"))
             .withColumn("doctor_no", F.dense_rank().over(Window.orderBy(*doctor))))
    rows = (role_rows(lines).join(F.broadcast(known.select("staff_id", "doctor_no")), "staff_id")
            .select(month_start("service_ts").alias("month"), care_setting("patient_type").alias("setting"),
                    F.col("patient_class_id").alias("class_id"), "doctor_no", "patient_code", "role", "service_code"))
    performed = F.col("role") == "performer"
    counts = distinct_counts(rows, ["month", "setting", "class_id", "doctor_no"],
                             "patient_code", {"patients": performed, "examined": performed & is_exam(),
                                              "lab_referred": F.col("role") == "referrer"})
    named = counts.join(F.broadcast(known.select("doctor_no", *doctor).distinct()), "doctor_no")
    return named.select("month", "setting", "class_id", class_label("class_id").alias("class_label"),
                        *doctor, "patients", "examined", "lab_referred")


def number_doctors(activity: DataFrame) -> DataFrame:
    """Adds ``row_no``: doctors numbered per setting by code, specialty and name
    (nulls last); rows without a code get no number.

    Only the distinct doctors, at most as many per setting as staff rows, are numbered. Their
    numbers are broadcast to the activity rows, which are read twice and should be materialised.
    """
    doctor = ["staff_code", "specialty_name", "doctor_name"]
    order = Window.partitionBy("setting").orderBy(*[F.asc_nulls_last(c) for c in doctor])
    numbers = (activity.where("staff_code is not null").select("setting", *doctor).distinct()
               .withColumn("row_no", F.row_number().over(order)).alias("n"))
    rows = activity.alias("a")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("setting", *doctor)]
    return rows.join(F.broadcast(numbers), same, "left").select("a.*", "n.row_no")


MATRIX_METRICS = ("patients", "examined", "lab_referred")


def doctor_activity_matrix(service_lines: DataFrame, staff: DataFrame, specialties: DataFrame,
                           start=None, end=None) -> DataFrame:
    """Activity by class as a matrix: one row per setting, numbered doctor and month.

    The 33 cells are named ``<metric>_<class id>``, with ``other`` for unlisted and
    missing classes; a cell without rows is 0. The columns are fixed, so the matrix needs
    no pass over the data to find them and does not widen with the period.
    """
    return _matrix(number_doctors(materialize(
        doctor_activity_by_class(service_lines, staff, specialties, start, end))))


def _matrix(activity: DataFrame) -> DataFrame:
    listed = F.coalesce(F.col("class_id").isin(list(config.CLASS_LABELS)), F.lit(False))
    classes = {str(c): F.col("class_id") == c for c in config.CLASS_LABELS} | {"other": ~listed}
    cells = [F.coalesce(F.sum(F.when(is_class, F.col(metric))), F.lit(0)).cast("long").alias(f"{metric}_{name}")
             for metric in MATRIX_METRICS for name, is_class in classes.items()]
    return (activity.where("row_no is not null")
            .groupBy("setting", "row_no", "month", "staff_code", "specialty_name", "doctor_name").agg(*cells)
            .orderBy("setting", "row_no", "month"))


def doctor_activity_workbook(service_lines: DataFrame, staff: DataFrame, specialties: DataFrame, path: str,
                             start=None, end=None, overwrite: bool = False) -> DataFrame:
    """The monthly activity job: numbered activity rows, and one matrix per care setting written under ``path``.

    The written cells are named for readers: ``<metric>|<class label>``.
    """
    activity = number_doctors(materialize(doctor_activity_by_class(service_lines, staff, specialties, start, end)))
    labels = {str(c): label for c, label in config.CLASS_LABELS.items()} | {"other": config.OTHER_CLASS_LABEL}
    matrix = _matrix(activity).withColumnsRenamed(
        {f"{m}_{name}": f"{m}|{label}" for m in MATRIX_METRICS for name, label in labels.items()})
    write_split(matrix, ["setting"], path, overwrite=overwrite, order=["row_no"])
    return activity.select("setting", "row_no", "month", "class_id", "class_label", "staff_code",
                           "specialty_name", "doctor_name", "patients", "examined", "lab_referred")


# ---------------------------------------------------------------- crosstabs and exports

def _crosstab(cells: DataFrame) -> DataFrame:
    """Doctor x month crosstab per role and setting with a total column and a total row.

    ``series`` is the heading of each role and setting.
    ``cells`` holds role, setting, doctor_name, month and a positive count.
    Column names are the months as 'yyyy-MM'; missing cells are 0. The cells
    (doctors x months) are materialised first, so reading the month names does
    not run the scan twice.
    """
    cells = materialize(cells.withColumn("col", F.date_format("month", "yyyy-MM")))
    months = sorted(r[0] for r in cells.select("col").distinct().collect())
    wide = pivot_wide(cells, ["role", "setting", "doctor_name"], "col", "n", values=months, fill=0)
    total = sum((F.col(f"`{m}`") for m in months), F.lit(0))
    wide = wide.withColumn("total", total.cast("long")).withColumn("is_total", F.lit(False))
    sums = wide.groupBy("role", "setting").agg(*[F.sum(f"`{m}`").alias(m) for m in months],
                                               F.sum("total").cast("long").alias("total"))
    sums = sums.withColumn("doctor_name", F.lit(None).cast("string")).withColumn("is_total", F.lit(True))
    cols = ["role", "setting", series_label().alias("series"), "doctor_name", "is_total", *[f"`{m}`" for m in months], "total"]
    return wide.select(*cols).unionByName(sums.select(*cols))


def doctor_month_crosstab(service_lines: DataFrame, staff: DataFrame, codes=None, start=None,
                          end=None) -> DataFrame:
    """Positive export counts pivoted doctor x month per role and setting, with margins."""
    return _inclusive_crosstab(doctor_activity_export(service_lines, staff, codes, start, end))


def _inclusive_crosstab(export: DataFrame) -> DataFrame:
    cells = export.select("role", "doctor_name", "month", F.explode(F.array(
        F.struct(F.lit("outpatient").alias("setting"), F.col("outpatients").alias("n")),
        F.struct(F.lit("inpatient").alias("setting"), F.col("inpatients").alias("n")))).alias("_s")
    ).select("role", F.col("_s.setting").alias("setting"), "doctor_name", "month", F.col("_s.n").alias("n"))
    return _crosstab(cells.filter(F.col("n") > 0))


def doctor_month_crosstab_exclusive(service_lines: DataFrame, staff: DataFrame, codes=None, start=None,
                                    end=None) -> DataFrame:
    """Variant: a doctor-month is outpatient when that count is positive, else inpatient.

    This loses the inpatients of months that also had outpatients, as the
    original export did; kept as a documented variant.
    """
    export = doctor_activity_export(service_lines, staff, codes, start, end)
    out = F.col("outpatients") > 0
    cells = export.select("role", "doctor_name", "month",
                          F.when(out, F.lit("outpatient")).otherwise(F.lit("inpatient")).alias("setting"),
                          F.when(out, F.col("outpatients")).otherwise(F.col("inpatients")).alias("n"))
    return _crosstab(cells.filter(F.col("n") > 0))


def doctor_leaderboard_export(service_lines: DataFrame, staff: DataFrame, category: str, specialty_id: int,
                              path: str, start=None, end=None, overwrite: bool = False) -> DataFrame:
    """The bot's export: winners, their monthly role counts and the crosstabs, as named results."""
    board = materialize(leaderboard(service_lines, staff, category, specialty_id, start, end))
    counts = materialize(doctor_activity_export(service_lines, staff, board.select("staff_code"), start, end))
    results = {"leaderboard": board, "monthly_counts": counts.withColumn("month_label", month_label("month", "en")),
               "crosstab": _inclusive_crosstab(counts)}
    written = write_report(results, path, overwrite=overwrite)
    return board.sparkSession.createDataFrame(sorted(written.items()), "result string, path string")


# ---------------------------------------------------------------- staff lookups

def search_staff(staff: DataFrame, text: str) -> DataFrame:
    """Staff whose full name contains the trimmed text or whose code equals it, ignoring case.

    The text is matched literally ('%' and '_' are ordinary characters); an
    empty text matches nothing.
    """
    needle = (text or "").strip(" ")
    if not needle:
        return staff.limit(0).select("staff_id", "staff_code", full_name().alias("doctor_name"))
    name = full_name()
    # Both sides are lower-cased by the same (Spark) function.
    wanted = F.lower(F.lit(needle))
    hit = F.lower(name).contains(wanted) | (F.lower(F.col("staff_code")) == wanted)
    return staff.filter(F.coalesce(hit, F.lit(False))).select("staff_id", "staff_code", name.alias("doctor_name"))


def list_specialties(specialties: DataFrame, ids: Sequence[int] = config.SELECTABLE_SPECIALTIES) -> DataFrame:
    """The selectable specialties, by name (null names last), then id."""
    return (specialties.filter(F.col("specialty_id").isin(list(ids)))
            .select("specialty_id", "specialty_name")
            .orderBy(F.asc_nulls_last("specialty_name"), "specialty_id"))


# ---------------------------------------------------------------- whole-table runs
# Code-based reports run for every coded doctor; single-specialty reports for
# the specialty with the most staff; bot windows end at the last service day.

def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def busiest_specialty(staff: DataFrame) -> int:
    """The specialty with the most staff rows (lowest id on ties)."""
    row = (staff.filter(F.col("specialty_id").isNotNull()).groupBy("specialty_id").count()
           .orderBy(F.desc("count"), "specialty_id").first())
    return int(row[0])


def last_service_day(service_lines: DataFrame) -> dt.date:
    return service_lines.agg(F.max("service_ts")).first()[0].date()


def run_doctor_monthly_patients(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return doctor_monthly_patients(lines, staff, coded_staff(staff), "performer")


def run_doctor_monthly_lab_referrals(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return doctor_monthly_lab_referrals(lines, staff, coded_staff(staff))


def run_doctor_activity_export(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return doctor_activity_export(lines, staff, coded_staff(staff))


def run_doctor_monthly_activity_all(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return doctor_monthly_activity_all(lines, staff)


def run_doctor_comparison(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return doctor_comparison(lines, staff, coded_staff(staff))


def run_specialty_activity(spark, source_dir):
    lines, staff, specs = _tables(spark, source_dir, "service_lines", "staff", "specialties")
    return specialty_activity(lines, staff, specs, busiest_specialty(staff))


def run_specialty_series(spark, source_dir):
    lines, staff, specs = _tables(spark, source_dir, "service_lines", "staff", "specialties")
    return specialty_series(lines, staff, specs, busiest_specialty(staff), "all")


def _run_board(category: str):
    def run(spark, source_dir):
        lines, staff = _tables(spark, source_dir, "service_lines", "staff")
        return leaderboard(lines, staff, category, busiest_specialty(staff))
    return run


run_top_performers_outpatient = _run_board("performer_outpatient")
run_top_performers_inpatient = _run_board("performer_inpatient")
run_top_referrers_outpatient = _run_board("referrer_outpatient")
run_top_referrers_inpatient = _run_board("referrer_inpatient")
run_top_lab_referrers_outpatient = _run_board("lab_referrer_outpatient")
run_top_lab_referrers_inpatient = _run_board("lab_referrer_inpatient")


def run_top_doctor_trend(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return top_doctor_trend(lines, staff, "performer_outpatient", busiest_specialty(staff))


def run_bot_leaderboard_request(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return bot_leaderboard_request(lines, staff, "performer_outpatient", busiest_specialty(staff), 365,
                                   last_service_day(lines))


def run_leaderboards_all_specialties(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return leaderboards_all_specialties(lines, staff, last_service_day(lines))


def run_doctor_activity_by_class(spark, source_dir):
    return doctor_activity_by_class(*_tables(spark, source_dir, "service_lines", "staff", "specialties"))


def run_doctor_activity_matrix(spark, source_dir):
    return doctor_activity_matrix(*_tables(spark, source_dir, "service_lines", "staff", "specialties"))


def run_doctor_activity_workbook(spark, source_dir):
    return doctor_activity_workbook(*_tables(spark, source_dir, "service_lines", "staff", "specialties"),
                                    run_dir(spark, "doctor_activity_workbook"))


def run_doctor_month_crosstab(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return doctor_month_crosstab(lines, staff, coded_staff(staff))


def run_doctor_month_crosstab_exclusive(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return doctor_month_crosstab_exclusive(lines, staff, coded_staff(staff))


def run_doctor_leaderboard_export(spark, source_dir):
    lines, staff = _tables(spark, source_dir, "service_lines", "staff")
    return doctor_leaderboard_export(lines, staff, "performer_outpatient", busiest_specialty(staff),
                                     run_dir(spark, "doctor_leaderboard_export"))


STAFF_SEARCH_TEXT = "zadə"


def run_search_staff(spark, source_dir):
    return search_staff(read_table(spark, source_dir, "staff"), STAFF_SEARCH_TEXT)


def run_list_specialties(spark, source_dir):
    return list_specialties(read_table(spark, source_dir, "specialties"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the stored tables stating what the whole-table runs return:
# every coded doctor, the specialty with the most staff, bot windows ending on
# the last service day. Roles are separate branches joined by UNION ALL.

_NAME = "concat(coalesce(d.first_name, ''), ' ', coalesce(d.last_name, ''))"
_MONTH = "CAST(date_trunc('month', s.service_ts) AS DATE)"
_BUSIEST = ("(SELECT specialty_id FROM staff WHERE specialty_id IS NOT NULL "
            "GROUP BY specialty_id ORDER BY COUNT(*) DESC, specialty_id LIMIT 1)")
_LAB = "contains(lower(s.service_group), 'lab')"


def _role_month_sql(role: str, role_id: str, lab: bool, coded: bool) -> str:
    return f"""
SELECT '{role}' AS role, d.staff_id, {_NAME} AS doctor_name, {_MONTH} AS month,
       CAST(COUNT(DISTINCT CASE WHEN contains(s.patient_type, 'Ayaktan') THEN s.patient_code END) AS BIGINT) AS outpatients,
       CAST(COUNT(DISTINCT CASE WHEN contains(s.patient_type, 'Yatan') THEN s.patient_code END) AS BIGINT) AS inpatients,
       CAST(year({_MONTH}) AS INTEGER) AS year, CAST(month({_MONTH}) AS INTEGER) AS month_no
FROM service_lines s JOIN staff d ON s.{role_id} = d.staff_id
WHERE {'d.staff_code IS NOT NULL' if coded else 'TRUE'} {'AND ' + _LAB if lab else ''}
GROUP BY d.staff_id, doctor_name, month
"""


DOCTOR_MONTHLY_PATIENTS_SQL = f"""
SELECT role, staff_id, doctor_name, month, year, month_no, outpatients, inpatients
FROM ({_role_month_sql('performer', 'performer_id', False, True)})
"""

DOCTOR_MONTHLY_LAB_REFERRALS_SQL = f"""
SELECT role, staff_id, doctor_name, month, year, month_no, outpatients, inpatients
FROM ({_role_month_sql('lab_referrer', 'referrer_id', True, True)})
"""

DOCTOR_ACTIVITY_EXPORT_SQL = (_role_month_sql("performer", "performer_id", False, True) + "UNION ALL"
                              + _role_month_sql("referrer", "referrer_id", False, True) + "UNION ALL"
                              + _role_month_sql("lab_referrer", "referrer_id", True, True))

DOCTOR_MONTHLY_ACTIVITY_ALL_SQL = (_role_month_sql("performer", "performer_id", False, False) + "UNION ALL"
                                   + _role_month_sql("referrer", "referrer_id", False, False) + "UNION ALL"
                                   + _role_month_sql("lab_referrer", "referrer_id", True, False))

DOCTOR_COMPARISON_SQL = f"""
WITH e AS ({DOCTOR_ACTIVITY_EXPORT_SQL}),
long AS (
  SELECT role, 'outpatient' AS setting, month, staff_id, doctor_name, outpatients AS patients FROM e
  UNION ALL
  SELECT role, 'inpatient', month, staff_id, doctor_name, inpatients FROM e),
months AS (SELECT DISTINCT role, setting, month FROM long),
docs AS (SELECT DISTINCT role, setting, staff_id, doctor_name FROM long),
grid AS (SELECT m.role, m.setting, m.month, d.staff_id, d.doctor_name
         FROM months m JOIN docs d ON d.role = m.role AND d.setting = m.setting)
SELECT g.role, g.setting, g.month, g.staff_id, g.doctor_name, l.patients,
       CAST(COALESCE(SUM(l.patients) OVER (PARTITION BY g.role, g.setting, g.staff_id), 0) AS BIGINT) AS series_total
FROM grid g LEFT JOIN long l
  ON l.role = g.role AND l.setting = g.setting AND l.month = g.month AND l.staff_id = g.staff_id
"""

_AZ_MONTHS_SQL = "[" + ", ".join(f"'{m}'" for m in config.AZ_MONTHS) + "]"

SPECIALTY_ACTIVITY_SQL = f"""
WITH members AS (
  SELECT d.staff_id, {_NAME} AS doctor_name, p.specialty_name
  FROM staff d LEFT JOIN specialties p ON p.specialty_id = d.specialty_id
  WHERE d.specialty_id = {_BUSIEST}),
performed AS (
  SELECT {_MONTH} AS month, m.doctor_name, s.patient_type, s.service_group, m.specialty_name,
         COUNT(DISTINCT s.visit_id) AS performed, 0 AS referred
  FROM service_lines s JOIN members m ON s.performer_id = m.staff_id GROUP BY 1, 2, 3, 4, 5),
referred AS (
  SELECT {_MONTH} AS month, m.doctor_name, s.patient_type, s.service_group, m.specialty_name,
         0 AS performed, COUNT(DISTINCT s.visit_id) AS referred
  FROM service_lines s JOIN members m ON s.referrer_id = m.staff_id GROUP BY 1, 2, 3, 4, 5)
SELECT month, list_extract({_AZ_MONTHS_SQL}, month(month)) || ' ' || strftime(month, '%Y') AS month_label,
       doctor_name, patient_type, service_group, specialty_name,
       CAST(SUM(performed) AS BIGINT) AS performed, CAST(SUM(referred) AS BIGINT) AS referred
FROM (SELECT * FROM performed UNION ALL SELECT * FROM referred)
GROUP BY month, doctor_name, patient_type, service_group, specialty_name
"""


def _leaderboard_sql(category: str, window: str = "TRUE", specialty: str = _BUSIEST) -> str:
    role, lab, marker = CATEGORIES[category]
    out = "total" if marker == "Ayaktan" else "CAST(0 AS BIGINT)"
    inp = "CAST(0 AS BIGINT)" if marker == "Ayaktan" else "total"
    return f"""
WITH g AS (
  SELECT d.staff_code, CAST(COUNT(DISTINCT s.patient_code) AS BIGINT) AS total, MAX({_NAME}) AS doctor_name
  FROM service_lines s JOIN staff d ON s.{ROLE_IDS[role]} = d.staff_id
  WHERE d.specialty_id = {specialty} AND contains(s.patient_type, '{marker}') {'AND ' + _LAB if lab else ''}
    AND {window}
  GROUP BY d.staff_code),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total DESC, staff_code ASC NULLS LAST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, doctor_name, staff_code, {out} AS outpatients, {inp} AS inpatients, total
FROM r WHERE rank <= {config.TOP_K} AND staff_code IS NOT NULL AND trim(staff_code) <> ''
"""


TOP_PERFORMERS_OUTPATIENT_SQL = _leaderboard_sql("performer_outpatient")
TOP_PERFORMERS_INPATIENT_SQL = _leaderboard_sql("performer_inpatient")
TOP_REFERRERS_OUTPATIENT_SQL = _leaderboard_sql("referrer_outpatient")
TOP_REFERRERS_INPATIENT_SQL = _leaderboard_sql("referrer_inpatient")
TOP_LAB_REFERRERS_OUTPATIENT_SQL = _leaderboard_sql("lab_referrer_outpatient")
TOP_LAB_REFERRERS_INPATIENT_SQL = _leaderboard_sql("lab_referrer_inpatient")

_AS_OF = "(SELECT CAST(MAX(service_ts) AS DATE) FROM service_lines)"

BOT_LEADERBOARD_REQUEST_SQL = f"""
SELECT CAST({_AS_OF} - 365 AS DATE) AS start_date, {_AS_OF} AS end_date, b.*
FROM ({_leaderboard_sql('performer_outpatient',
                        f"s.service_ts >= CAST({_AS_OF} - 365 AS TIMESTAMP) AND s.service_ts <= CAST({_AS_OF} AS TIMESTAMP)")}) b
"""

_CATEGORY_ROWS = ", ".join(f"('{n}', '{r}', {str(lab).upper()}, '{m}')"
                           for n, r, lab, m in config.LEADERBOARD_CATEGORIES)

LEADERBOARDS_ALL_SPECIALTIES_SQL = f"""
WITH w AS (SELECT * FROM (VALUES (90), (180), (365)) t(window_days)),
c AS (SELECT * FROM (VALUES {_CATEGORY_ROWS}) t(category, role, lab, marker)),
g AS (
  SELECT d.specialty_id, w.window_days, c.category, d.staff_code,
         CAST(COUNT(DISTINCT s.patient_code) AS BIGINT) AS patients, MAX({_NAME}) AS doctor_name
  FROM service_lines s, w, c, staff d
  WHERE d.staff_id = CASE WHEN c.role = 'performer' THEN s.performer_id ELSE s.referrer_id END
    AND d.specialty_id IS NOT NULL
    AND s.service_ts >= CAST({_AS_OF} - w.window_days AS TIMESTAMP) AND s.service_ts <= CAST({_AS_OF} AS TIMESTAMP)
    AND contains(s.patient_type, c.marker) AND (NOT c.lab OR {_LAB})
  GROUP BY 1, 2, 3, 4),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY specialty_id, window_days, category
                                   ORDER BY patients DESC, staff_code ASC NULLS LAST) AS rank FROM g)
SELECT CAST(specialty_id AS INTEGER) AS specialty_id, CAST(window_days AS INTEGER) AS window_days, category,
       CAST(rank AS INTEGER) AS rank, doctor_name, staff_code, patients
FROM r WHERE rank <= {config.TOP_K} AND staff_code IS NOT NULL AND trim(staff_code) <> ''
"""

SPECIALTY_SERIES_SQL = f"""
WITH a AS ({SPECIALTY_ACTIVITY_SQL}),
c AS (SELECT * FROM (VALUES {_CATEGORY_ROWS}) t(category, role, lab, marker)),
cells AS (
  SELECT c.category, a.month, a.doctor_name,
         CAST(SUM(CASE WHEN c.role = 'performer' THEN a.performed ELSE a.referred END) AS BIGINT) AS visits
  FROM a, c
  WHERE contains(lower(a.patient_type), lower(c.marker))
    AND (NOT c.lab OR contains(lower(a.service_group), 'lab'))
    AND (CASE WHEN c.role = 'performer' THEN a.performed ELSE a.referred END) > 0
  GROUP BY 1, 2, 3),
grid AS (SELECT m.category, m.month, d.doctor_name
         FROM (SELECT DISTINCT category, month FROM cells) m
         JOIN (SELECT DISTINCT category, doctor_name FROM cells) d ON d.category = m.category)
SELECT g.category, g.month, g.doctor_name, CAST(COALESCE(x.visits, 0) AS BIGINT) AS visits,
       CAST(SUM(COALESCE(x.visits, 0)) OVER (PARTITION BY g.category, g.doctor_name) AS BIGINT) AS series_total
FROM grid g LEFT JOIN cells x ON x.category = g.category AND x.month = g.month AND x.doctor_name = g.doctor_name
"""

TOP_DOCTOR_TREND_SQL = f"""
WITH board AS ({_leaderboard_sql('performer_outpatient')}),
winners AS (SELECT d.staff_id, d.staff_code, {_NAME} AS doctor_name FROM staff d
            WHERE d.staff_code IN (SELECT staff_code FROM board)),
counts AS (
  SELECT w.staff_id, {_MONTH} AS month,
         CAST(COUNT(DISTINCT CASE WHEN contains(s.patient_type, 'Ayaktan') THEN s.patient_code END) AS BIGINT) AS patients
  FROM service_lines s JOIN winners w ON s.performer_id = w.staff_id GROUP BY 1, 2),
months AS (SELECT DISTINCT month FROM counts)
SELECT m.month, w.staff_id, w.staff_code, w.doctor_name, c.patients,
       CAST(COALESCE(SUM(c.patients) OVER (PARTITION BY w.staff_id), 0) AS BIGINT) AS series_total
FROM winners w CROSS JOIN months m LEFT JOIN counts c ON c.staff_id = w.staff_id AND c.month = m.month
"""

_SETTING_SQL = """CASE
    WHEN regexp_matches(upper(trim(s.patient_type)), '^A-?AYAKTAN') OR upper(trim(s.patient_type)) IN ('AYAKTAN', 'A')
      THEN 'outpatient'
    WHEN regexp_matches(upper(trim(s.patient_type)), '^Y-?YATAN') OR upper(trim(s.patient_type)) IN ('YATAN', 'Y')
      THEN 'inpatient'
    ELSE 'other' END"""

_CLASS_LABEL_SQL = ("CASE class_id " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in config.CLASS_LABELS.items())
                    + f" ELSE '{config.OTHER_CLASS_LABEL}' END")

DOCTOR_ACTIVITY_BY_CLASS_SQL = f"""
WITH doc AS (
  SELECT d.staff_id, d.staff_code, p.specialty_name, {_NAME} AS doctor_name
  FROM staff d JOIN specialties p ON p.specialty_id = d.specialty_id),
performed AS (
  SELECT {_MONTH} AS month, {_SETTING_SQL} AS setting, s.patient_class_id AS class_id,
         o.staff_code, o.specialty_name, o.doctor_name,
         COUNT(DISTINCT s.patient_code) AS patients,
         COUNT(DISTINCT CASE WHEN starts_with(s.service_code, 'MUA') OR ends_with(s.service_code, 'KONT')
                             THEN s.patient_code END) AS examined,
         0 AS lab_referred
  FROM service_lines s JOIN doc o ON s.performer_id = o.staff_id GROUP BY 1, 2, 3, 4, 5, 6),
lab AS (
  SELECT {_MONTH} AS month, {_SETTING_SQL} AS setting, s.patient_class_id AS class_id,
         o.staff_code, o.specialty_name, o.doctor_name, 0, 0, COUNT(DISTINCT s.patient_code)
  FROM service_lines s JOIN doc o ON s.referrer_id = o.staff_id
  WHERE s.service_group = 'Laboratuvar' GROUP BY 1, 2, 3, 4, 5, 6)
SELECT month, setting, class_id, {_CLASS_LABEL_SQL} AS class_label, staff_code, specialty_name, doctor_name,
       CAST(SUM(patients) AS BIGINT) AS patients, CAST(SUM(examined) AS BIGINT) AS examined,
       CAST(SUM(lab_referred) AS BIGINT) AS lab_referred
FROM (SELECT * FROM performed UNION ALL SELECT * FROM lab)
GROUP BY month, setting, class_id, staff_code, specialty_name, doctor_name
"""

DOCTOR_ACTIVITY_WORKBOOK_SQL = f"""
WITH a AS ({DOCTOR_ACTIVITY_BY_CLASS_SQL}),
docs AS (SELECT DISTINCT setting, staff_code, specialty_name, doctor_name FROM a WHERE staff_code IS NOT NULL),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY setting ORDER BY staff_code NULLS LAST,
                                   specialty_name NULLS LAST, doctor_name NULLS LAST) AS row_no FROM docs)
SELECT a.setting, CAST(n.row_no AS INTEGER) AS row_no, a.month, a.class_id, a.class_label, a.staff_code,
       a.specialty_name, a.doctor_name, a.patients, a.examined, a.lab_referred
FROM a LEFT JOIN n ON n.setting = a.setting AND n.staff_code = a.staff_code
  AND n.specialty_name IS NOT DISTINCT FROM a.specialty_name AND n.doctor_name IS NOT DISTINCT FROM a.doctor_name
"""

_MATRIX_CELLS_SQL = ",\n       ".join(
    f"CAST(COALESCE(SUM({metric}) FILTER ({condition}), 0) AS BIGINT) AS {metric}_{name}"
    for metric in MATRIX_METRICS
    for name, condition in [*((c, f"class_id = {c}") for c in config.CLASS_LABELS),
                            ("other", f"class_id IS NULL OR class_id NOT IN {tuple(config.CLASS_LABELS)}")])

DOCTOR_ACTIVITY_MATRIX_SQL = f"""
SELECT setting, row_no, month, staff_code, specialty_name, doctor_name,
       {_MATRIX_CELLS_SQL}
FROM ({DOCTOR_ACTIVITY_WORKBOOK_SQL}) WHERE staff_code IS NOT NULL
GROUP BY setting, row_no, month, staff_code, specialty_name, doctor_name
"""

SEARCH_STAFF_SQL = f"""
SELECT d.staff_id, d.staff_code, {_NAME} AS doctor_name FROM staff d
WHERE contains(lower({_NAME}), lower('{STAFF_SEARCH_TEXT}')) OR lower(d.staff_code) = lower('{STAFF_SEARCH_TEXT}')
"""

LIST_SPECIALTIES_SQL = f"""
SELECT specialty_id, specialty_name FROM specialties
WHERE specialty_id IN ({', '.join(str(i) for i in config.SELECTABLE_SPECIALTIES)})
ORDER BY specialty_name NULLS LAST, specialty_id
"""

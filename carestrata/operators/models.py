"""Spark ML models trained on the flattened record tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from carestrata.functions.times import (
    SECONDS_PER_DAY,
    instant,
    utc_year,
    seconds_between,
)
from carestrata.operators.care import INPATIENT, stays_with_next_admission
from carestrata.operators.gold import COUNT_COLUMNS, key_by_patient_ref
from carestrata.operators.keyed import lookup
from carestrata.operators.ordered import running_sum, scan
from carestrata.operators.typed import with_period
from carestrata.session import map_concurrently
from carestrata.sources.scratch import materialize, materialize_with_count

EMERGENCY_CLASS_CODE = "EMER"
# Limit the encounter lookback so later stays don't appear riskier just from having more history.
FEATURE_LOOKBACK = timedelta(days=365)
_MAX_AGE = 110

_KMEANS_SEEDS = (1, 2, 3, 4)


def build_stay_features(
    encounters: DataFrame, patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return each inpatient stay of a known patient, with ``features`` as of discharge."""
    lookback_deltas = explode(
        create_map(lit(1), "end", lit(-1), _add_interval("end", FEATURE_LOOKBACK))
    )
    encounter_deltas = with_period(encounters).select(
        "*", lookback_deltas.alias("visits", "at")
    )
    visit_events = encounter_deltas.select(
        "patient_ref",
        "at",
        "resource_id",
        "visits",
        when(col("class_code") == INPATIENT, col("visits")).alias("admissions"),
        when(col("class_code") == EMERGENCY_CLASS_CODE, col("visits")).alias(
            "emergencies"
        ),
    )
    recorded_at = instant("recorded_date").alias("at")
    condition_events = conditions.select(
        "patient_ref", recorded_at, "resource_id", lit(1).alias("findings")
    )
    events = visit_events.unionByName(condition_events, allowMissingColumns=True)

    # Events have a null encounter_id, so on timestamp ties they sort first and count toward the stay.
    stays = materialize(stays_with_next_admission(encounters).drop("match")).withColumn(
        "at", col("end")
    )
    count_columns = ["visits", "admissions", "emergencies", "findings"]
    has_timestamp = isnotnull("at")
    running_counts = scan(
        stays.unionByName(events, allowMissingColumns=True),
        ["patient_ref"],
        ["at", "encounter_id", "resource_id"],
        **{
            name: running_sum(zeroifnull(when(has_timestamp, col(name))))
            for name in count_columns
        },
    )

    birth_years = key_by_patient_ref(
        patients, utc_year(instant("birth_date")).alias("born")
    )
    raw_age = utc_year("end") - col("born")
    age = when(raw_age.between(0, _MAX_AGE), raw_age)
    features = array(
        zeroifnull(age),
        age.isNull().cast("int"),
        log1p(seconds_between("start", "end") / SECONDS_PER_DAY),
        *map(log1p, count_columns),
    )
    matched_stays = lookup(
        running_counts.where(isnotnull("encounter_id")),
        birth_years,
        ["patient_ref"],
        "inner",
    )
    return matched_stays.select(
        "encounter_id", "end", "readmitted", features.alias("features")
    )


def _add_interval(column: str, interval: timedelta) -> Column:
    return timestamp_micros(unix_micros(column) + interval // timedelta(microseconds=1))


def score_readmissions(
    stays: DataFrame,
    train_before: datetime,
    score_from: datetime,
    score_before: datetime,
) -> DataFrame:
    """Fit a logistic regression on earlier stays and predict ``risk`` for later ones.

    ``stays`` is the output of ``build_stay_features``. Leave 30 days between the training and
    scoring periods to avoid leakage, since the readmission label looks that far ahead.
    """
    stays = materialize(stays)
    training_stays = stays.where(col("end") < train_before)
    scoring_stays = stays.where(
        (col("end") >= score_from) & (col("end") < score_before)
    )

    stay_count, readmitted_count = training_stays.agg(
        count("*"), count_if("readmitted")
    ).first()
    if readmitted_count in (0, stay_count):
        base_rate = lit((readmitted_count + 1) / (stay_count + 2))
        return scoring_stays.select(
            "encounter_id", "readmitted", base_rate.alias("risk")
        )
    training_data = training_stays.select(
        array_to_vector(col("features")).alias("features"),
        col("readmitted").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data)
    terms = (
        col("features")[index] * w
        for index, w in enumerate(model.coefficients.tolist())
    )
    risk = 1 / (1 + exp(-sum(terms, model.intercept)))
    return scoring_stays.select("encounter_id", "readmitted", risk.alias("risk"))


def segment_patients(summary: DataFrame, year: int, num_segments: int) -> DataFrame:
    """Cluster patients of known age by age and care utilisation using k-means.

    Counts are log-transformed and all four features are standardised. The model is fitted on
    distinct points weighted by patient count; the lowest-cost of several random starts is used.
    """
    feature_columns = ["age", *COUNT_COLUMNS.values()]
    patients = summary.withColumn("age", year - utc_year(instant("birth_date"))).dropna(
        subset="age"
    )
    patients = materialize(patients.select("patient_id", *feature_columns))

    unscaled = [col("age"), *map(log1p, COUNT_COLUMNS.values())]
    stats = patients.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in unscaled)
    ).first()
    if not any(stddev for _, stddev in stats):
        return patients.withColumn("segment", lit(0))
    scaled = [
        (feature - mean) / (stddev or 1)
        for feature, (mean, stddev) in zip(unscaled, stats)
    ]
    features = array_to_vector(array(*scaled))

    points, point_count = materialize_with_count(
        patients.groupBy(*feature_columns).count()
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        k = min(num_segments, point_count)
        # Spark's default initialisation samples candidate centres and fails if it gets fewer than k.
        kmeans = KMeans(
            k=k, initMode="random", weightCol="count", maxIter=50, tol=0.01, seed=seed
        )
        return kmeans.fit(points.withColumn("features", features))

    models = map_concurrently(summary.sparkSession, _KMEANS_SEEDS, fit_kmeans)
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(patients.withColumn("features", features))
    return predictions.select(*patients.columns, col("prediction").alias("segment"))

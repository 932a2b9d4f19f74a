"""Reference SQL of the exact queries, written for DuckDB.

Each constant states in plain SQL what one query of ``on_tables`` returns,
over views named like the stored tables (``ratings``, ``pairs``, ``users``,
``businesses``, ``checkins``, ``photos``).  The tests run these statements on
an independent engine and compare the rows with the Spark results.  Queries
whose output involves a trained model or an estimate have no entry.
"""

from __future__ import annotations

AS_OF = "2020-01-01 00:00:00"
NUMBER = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$"

_NOT_HEADER = """NOT (coalesce(contains(user_id, 'business_id'), false)
          OR coalesce(contains(business_id, 'business_id'), false)
          OR coalesce(contains(stars, 'business_id'), false))"""

_RR = f"""rr AS (
  SELECT user_id, business_id, CAST(regexp_extract(stars, '{NUMBER}', 1) AS DOUBLE) AS stars
  FROM ratings WHERE {_NOT_HEADER})"""

_RP = f"""rp AS (
  SELECT user_id, business_id,
         CASE WHEN regexp_matches(stars, '{NUMBER}')
              THEN CAST(regexp_extract(stars, '{NUMBER}', 1) AS DOUBLE) END AS stars
  FROM pairs WHERE {_NOT_HEADER})"""

_SIGNUP = """make_date(CAST(split_part(member_since, '-', 1) AS BIGINT),
                   CAST(split_part(member_since, '-', 2) AS BIGINT),
                   CAST(split_part(member_since, '-', 3) AS BIGINT))"""

_UF = f"""uf AS (
  SELECT user_id, CAST(average_stars AS DOUBLE) AS avg_stars_user,
         review_count AS num_reviews_user, useful AS num_useful_user, fans AS num_fans_user,
         funny AS num_funny_user, cool AS num_cool_user,
         (epoch(TIMESTAMP '{AS_OF}') - epoch(CAST({_SIGNUP} AS TIMESTAMP))) / 86400.0
           AS days_since_joining
  FROM users)"""


def _flag(key: str, level: str, name: str) -> str:
    return (f"CAST(coalesce(json_type(b.attributes, '$.{key}') = 'VARCHAR' AND "
            f"json_extract_string(b.attributes, '$.{key}') = '{level}', false) AS INTEGER) AS {name}")


_PRICE_PATH = "'$.RestaurantsPriceRange2'"
_PRICE = f"""CAST(CASE
      WHEN json_type(b.attributes, {_PRICE_PATH}) IS NULL
        OR json_type(b.attributes, {_PRICE_PATH}) = 'NULL' THEN 2
      WHEN json_type(b.attributes, {_PRICE_PATH}) IN ('UBIGINT', 'BIGINT')
        THEN CAST(json_extract(b.attributes, {_PRICE_PATH}) AS BIGINT)
      ELSE CAST(trim(json_extract_string(b.attributes, {_PRICE_PATH})) AS BIGINT) END AS INTEGER)"""

_BT = """bt AS (
  SELECT b.business_id,
         count(t.id) FILTER (WHERE t.type = 'VARCHAR' AND t.atom = '"True"'
                               AND t.fullkey NOT LIKE '%[%') AS n
  FROM businesses b, json_tree(b.attributes) t GROUP BY b.business_id)"""

_BF = f"""bf AS (
  SELECT b.business_id, b.stars AS stars_biz, b.review_count AS num_reviews_biz,
         {_PRICE} AS pricing_biz,
         CAST(b.is_open AS INTEGER) AS is_open,
         {_flag('NoiseLevel', 'quiet', 'is_quiet')},
         {_flag('NoiseLevel', 'average', 'is_average')},
         {_flag('NoiseLevel', 'loud', 'is_loud')},
         {_flag('NoiseLevel', 'very_loud', 'is_very_loud')},
         CAST(coalesce(len(json_keys(b.attributes)), 0) AS INTEGER) AS num_attributes,
         CAST(coalesce(bt.n, 0) AS INTEGER) AS num_true_attributes,
         CAST(coalesce(length(b.categories), 0) AS INTEGER) AS num_categories,
         {_flag('RestaurantsAttire', 'casual', 'is_casual')},
         {_flag('RestaurantsAttire', 'dressy', 'is_dressy')},
         {_flag('RestaurantsAttire', 'formal', 'is_formal')}
  FROM businesses b LEFT JOIN bt ON b.business_id = bt.business_id)"""

_CT = """ct AS (
  SELECT business_id, CAST(coalesce(list_sum(map_values(time)), 0) AS BIGINT) AS num_checkin
  FROM checkins)"""

_PC = """pc AS (SELECT business_id, count(*) AS num_photos FROM photos GROUP BY business_id)"""

_PROF = """prof AS (
  SELECT bf.*, CAST(coalesce(ct.num_checkin, 0) AS BIGINT) AS num_checkin,
         CAST(coalesce(pc.num_photos, 0) AS BIGINT) AS num_photos
  FROM bf LEFT JOIN ct ON bf.business_id = ct.business_id
          LEFT JOIN pc ON bf.business_id = pc.business_id)"""

_FEATURES = ["avg_stars_user", "num_reviews_user", "num_useful_user", "num_fans_user",
             "stars_biz", "num_reviews_biz", "pricing_biz", "is_open",
             "is_quiet", "is_average", "is_loud", "is_very_loud",
             "num_attributes", "num_true_attributes", "num_categories",
             "is_casual", "is_dressy", "is_formal", "num_checkin", "num_photos",
             "num_funny_user", "num_cool_user", "days_since_joining"]
_USER = {"avg_stars_user", "num_reviews_user", "num_useful_user", "num_fans_user",
         "num_funny_user", "num_cool_user", "days_since_joining"}
_PROFILE_COLS = ["stars_biz", "num_reviews_biz", "pricing_biz", "is_open", "is_quiet",
                 "is_average", "is_loud", "is_very_loud", "num_attributes",
                 "num_true_attributes", "num_categories", "is_casual", "is_dressy",
                 "is_formal", "num_checkin", "num_photos"]


def _matrix(rows: str) -> str:
    cols = ", ".join(f"{'uf' if f in _USER else 'prof'}.{f}" for f in _FEATURES)
    return (f"SELECT {rows}.user_id, {rows}.business_id, {rows}.stars, {cols} FROM {rows} "
            f"JOIN uf ON {rows}.user_id = uf.user_id "
            f"JOIN prof ON {rows}.business_id = prof.business_id")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BUSINESS_CTES = (_BT, _BF)
_PROFILE_CTES = (_BT, _BF, _CT, _PC, _PROF)

READ_RATINGS_SQL = _with(_RR) + "SELECT * FROM rr"
READ_PAIRS_SQL = _with(_RP) + "SELECT * FROM rp"
DROP_HEADER_LINES_SQL = f"SELECT user_id, business_id, stars FROM ratings WHERE {_NOT_HEADER}"
READ_USER_PROFILES_SQL = f"""SELECT user_id, CAST(average_stars AS DOUBLE) AS average_stars,
  review_count, useful, fans, funny, cool, {_SIGNUP} AS member_since FROM users"""
READ_CHECKINS_SQL = "SELECT business_id, time FROM checkins"
READ_PHOTOS_SQL = "SELECT photo_id, business_id FROM photos"

TENURE_DAYS_SQL = _with(_UF) + "SELECT user_id, days_since_joining FROM uf"
USER_FEATURES_SQL = _with(_UF) + (
    "SELECT user_id, avg_stars_user, num_reviews_user, num_useful_user, num_fans_user, "
    "num_funny_user, num_cool_user, days_since_joining FROM uf")
PRICE_TIER_SQL = _with(*_BUSINESS_CTES) + "SELECT business_id, pricing_biz FROM bf"
NOISE_ONE_HOT_SQL = _with(*_BUSINESS_CTES) + (
    "SELECT business_id, is_quiet, is_average, is_loud, is_very_loud FROM bf")
ATTIRE_ONE_HOT_SQL = _with(*_BUSINESS_CTES) + (
    "SELECT business_id, is_casual, is_dressy, is_formal FROM bf")
ATTIRE_ORDINAL_SQL = _with(*_BUSINESS_CTES) + (
    "SELECT business_id, CAST(is_casual + 2 * is_dressy + 3 * is_formal AS INTEGER) AS attire_num FROM bf")
ATTRIBUTE_COUNT_SQL = _with(*_BUSINESS_CTES) + "SELECT business_id, num_attributes FROM bf"
TRUE_ATTRIBUTE_COUNT_SQL = _with(*_BUSINESS_CTES) + "SELECT business_id, num_true_attributes FROM bf"
CATEGORY_SIZE_SQL = _with(*_BUSINESS_CTES) + "SELECT business_id, num_categories FROM bf"
CATEGORY_COUNT_SPLIT_SQL = r"""SELECT business_id, CAST(coalesce(len(list_filter(
    list_transform(string_split(categories, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
    lambda p: p <> '')), 0) AS INTEGER) AS num_categories FROM businesses"""
BUSINESS_FEATURES_SQL = _with(*_BUSINESS_CTES) + "SELECT * FROM bf"
CHECKIN_TOTALS_SQL = _with(_CT) + "SELECT * FROM ct"
PHOTO_COUNTS_SQL = _with(_PC) + "SELECT * FROM pc"
BUSINESS_PROFILE_SQL = _with(*_PROFILE_CTES) + "SELECT * FROM prof"
BUSINESS_ACTIVITY_COUNTS_SQL = _with(*_PROFILE_CTES) + (
    "SELECT business_id, num_checkin, num_photos FROM prof")
ATTACH_CHECKINS_SQL = _with(_CT) + (
    "SELECT b.business_id, ct.num_checkin FROM businesses b "
    "LEFT JOIN ct ON b.business_id = ct.business_id")
ATTACH_PHOTOS_SQL = _with(_PC) + (
    "SELECT b.business_id, pc.num_photos FROM businesses b "
    "LEFT JOIN pc ON b.business_id = pc.business_id")

_USER_COLS = ["avg_stars_user", "num_reviews_user", "num_useful_user", "num_fans_user",
              "num_funny_user", "num_cool_user", "days_since_joining"]
RATINGS_WITH_USERS_SQL = _with(_RR, _UF) + (
    "SELECT rr.user_id, rr.business_id, rr.stars, "
    + ", ".join(f"uf.{c}" for c in _USER_COLS)
    + " FROM rr JOIN uf ON rr.user_id = uf.user_id")
PAIRS_WITH_USERS_SQL = _with(_RP, _UF) + (
    "SELECT rp.user_id, rp.business_id, rp.stars, "
    + ", ".join(f"uf.{c}" for c in _USER_COLS)
    + " FROM rp JOIN uf ON rp.user_id = uf.user_id")
RATINGS_WITH_BUSINESSES_SQL = _with(_RR, *_PROFILE_CTES) + (
    "SELECT rr.user_id, rr.business_id, rr.stars, "
    + ", ".join(f"prof.{c}" for c in _PROFILE_COLS)
    + " FROM rr JOIN prof ON rr.business_id = prof.business_id")
PAIRS_WITH_BUSINESSES_SQL = _with(_RP, *_PROFILE_CTES) + (
    "SELECT rp.user_id, rp.business_id, rp.stars, "
    + ", ".join(f"prof.{c}" for c in _PROFILE_COLS)
    + " FROM rp JOIN prof ON rp.business_id = prof.business_id")

TRAINING_MATRIX_SQL = _with(_RR, _UF, *_PROFILE_CTES) + _matrix("rr")
SCORING_MATRIX_DROP_SQL = _with(_RP, _UF, *_PROFILE_CTES) + _matrix("rp")

USER_MEANS_SQL = _with(_UF) + "SELECT " + ", ".join(
    f"avg({c}) AS {c}" for c in _USER_COLS) + " FROM uf"
_BUSINESS_MEAN_COLS = ["stars_biz", "num_reviews_biz", "is_open",
                       "num_attributes", "num_true_attributes", "num_categories"]
BUSINESS_MEANS_SQL = _with(*_BUSINESS_CTES) + "SELECT " + ", ".join(
    f"avg({c}) AS {c}" for c in _BUSINESS_MEAN_COLS) + " FROM bf"

_COLD_DEFAULTS = {"pricing_biz": "2.0"}


def _imputed_select() -> str:
    cols = []
    for f in _FEATURES:
        if f in _USER:
            cols.append(f"CAST(CASE WHEN uf.user_id IS NOT NULL THEN uf.{f} ELSE um.{f} END AS DOUBLE) AS {f}")
        elif f in _BUSINESS_MEAN_COLS:
            cols.append(f"CAST(CASE WHEN prof.business_id IS NOT NULL THEN prof.{f} ELSE bm.{f} END AS DOUBLE) AS {f}")
        else:
            cols.append(f"CAST(CASE WHEN prof.business_id IS NOT NULL THEN prof.{f} "
                        f"ELSE {_COLD_DEFAULTS.get(f, '0.0')} END AS DOUBLE) AS {f}")
    return ("SELECT rp.user_id, rp.business_id, rp.stars, " + ", ".join(cols)
            + " FROM rp LEFT JOIN uf ON rp.user_id = uf.user_id"
            + " LEFT JOIN prof ON rp.business_id = prof.business_id, um, bm")


_UM = "um AS (" + "SELECT " + ", ".join(f"avg({c}) AS {c}" for c in _USER_COLS) + " FROM uf)"
_BM = "bm AS (" + "SELECT " + ", ".join(f"avg({c}) AS {c}" for c in _BUSINESS_MEAN_COLS) + " FROM bf)"
SCORING_MATRIX_IMPUTE_SQL = _with(_RP, _UF, *_PROFILE_CTES, _UM, _BM) + _imputed_select()
IMPUTE_MEANS_SQL = _with(_RP, _UF, *_PROFILE_CTES, _UM, _BM) + _imputed_select() + (
    " WHERE uf.user_id IS NULL OR prof.business_id IS NULL")

PAIR_COVERAGE_SQL = _with(_RP) + """, flagged AS (
  SELECT rp.user_id, rp.business_id,
         rp.user_id IN (SELECT user_id FROM users) AS user_known,
         rp.business_id IN (SELECT business_id FROM businesses) AS business_known
  FROM rp),
grid AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true))
         g(user_known, business_known))
SELECT g.user_known, g.business_known,
       count(f.user_id) AS pair_rows,
       count(DISTINCT (f.user_id, f.business_id)) AS distinct_pairs
FROM grid g LEFT JOIN flagged f
  ON f.user_known = g.user_known AND f.business_known = g.business_known
GROUP BY g.user_known, g.business_known"""

ORPHAN_CHECKINS_SQL = """SELECT business_id, count(*) AS checkin_rows,
  CAST(sum(coalesce(list_sum(map_values(time)), 0)) AS BIGINT) AS num_checkin
FROM checkins WHERE business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY business_id"""

ORPHAN_PHOTOS_SQL = """SELECT business_id, count(*) AS num_photos FROM photos
WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY business_id"""

REPEATED_CHECKIN_BUSINESSES_SQL = _with(_RR, _RP) + """, rep AS (
  SELECT business_id, count(*) AS checkin_rows FROM checkins
  WHERE business_id IN (SELECT business_id FROM businesses)
  GROUP BY business_id HAVING count(*) >= 2)
SELECT rep.business_id, rep.checkin_rows,
  (SELECT count(*) FROM rr WHERE rr.business_id = rep.business_id) AS rating_rows,
  (SELECT count(*) FROM rp WHERE rp.business_id = rep.business_id) AS pair_rows
FROM rep"""

DUPLICATE_RATING_PAIRS_SQL = _with(_RR) + """SELECT user_id, business_id, count(*) AS rating_rows,
  count(DISTINCT stars) AS distinct_stars, min(stars) AS min_stars, max(stars) AS max_stars
FROM rr GROUP BY user_id, business_id HAVING count(*) >= 2"""

RATING_KEY_SKEW_SQL = _with(_RR) + """, counts AS (
  SELECT 'business' AS entity, business_id AS id, count(*) AS rating_rows FROM rr GROUP BY business_id
  UNION ALL
  SELECT 'user' AS entity, user_id AS id, count(*) AS rating_rows FROM rr GROUP BY user_id),
ranked AS (
  SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY rating_rows DESC, id ASC) AS INTEGER) AS rank,
         id, rating_rows, rating_rows / (SELECT count(*) FROM rr) AS share
  FROM counts)
SELECT * FROM ranked WHERE rank <= 20"""

LABEL_DISTRIBUTION_SQL = _with(_RR, _RP) + """, labels AS (
  SELECT 'ratings' AS source, stars FROM rr
  UNION ALL SELECT 'pairs' AS source, stars FROM rp WHERE stars IS NOT NULL),
counts AS (SELECT source, stars, count(*) AS label_rows FROM labels GROUP BY source, stars)
SELECT source, stars, label_rows,
       label_rows / sum(label_rows) OVER (PARTITION BY source) AS share FROM counts"""

HEADER_ROW_COUNTS_SQL = f"""SELECT 'ratings' AS source,
  count(*) FILTER (WHERE NOT ({_NOT_HEADER})) AS header_rows,
  count(*) FILTER (WHERE {_NOT_HEADER}) AS data_rows FROM ratings
UNION ALL SELECT 'pairs' AS source,
  count(*) FILTER (WHERE NOT ({_NOT_HEADER})) AS header_rows,
  count(*) FILTER (WHERE {_NOT_HEADER}) AS data_rows FROM pairs"""

FEATURE_SUMMARY_SQL = _with(_RR, _UF, *_PROFILE_CTES) + ", tm AS (" + _matrix("rr") + ")\n" + (
    "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, count({f}) AS n, avg(CAST({f} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({f} AS DOUBLE)) AS stddev, CAST(min({f}) AS DOUBLE) AS min, "
        f"CAST(max({f}) AS DOUBLE) AS max FROM tm" for f in _FEATURES))

_STAND_IN = ("SELECT user_id, business_id, stars, (avg_stars_user + stars_biz) / 2.0 AS prediction "
             "FROM sm WHERE stars IS NOT NULL")
_SM = "sm AS (" + _matrix("rp") + ")"
RATING_RMSE_SQL = _with(_RP, _UF, *_PROFILE_CTES, _SM) + f""", s AS ({_STAND_IN})
SELECT count(*) AS n_scored, sqrt(avg((stars - prediction) * (stars - prediction))) AS rmse FROM s"""

ERROR_HISTOGRAM_SQL = _with(_RP, _UF, *_PROFILE_CTES, _SM) + f""", s AS ({_STAND_IN}),
b AS (SELECT CAST(least(floor(abs(stars - prediction)), 4) AS INTEGER) AS bucket FROM s)
SELECT g.bucket, count(b.bucket) AS n FROM range(5) g(bucket)
LEFT JOIN b ON b.bucket = g.bucket GROUP BY g.bucket"""

MEAN_BASELINE_RMSE_SQL = _with(_RR, _RP, _UF, *_PROFILE_CTES, _SM) + ", tm AS (" + _matrix("rr") + """)
SELECT (SELECT avg(stars) FROM tm) AS train_mean, count(*) AS n_scored,
       sqrt(avg((stars - (SELECT avg(stars) FROM tm)) * (stars - (SELECT avg(stars) FROM tm)))) AS rmse
FROM sm WHERE stars IS NOT NULL"""

WRITE_PREDICTIONS_SQL = _with(_RP, _UF, *_PROFILE_CTES, _SM) + (
    "SELECT user_id, business_id, (avg_stars_user + stars_biz) / 2.0 AS prediction FROM sm")

INPUT_VIOLATIONS_SQL = f"""SELECT 'ratings' AS table_name, user_id AS row_id, 'stars_not_number' AS problem
FROM ratings WHERE {_NOT_HEADER} AND NOT coalesce(regexp_matches(stars, '{NUMBER}'), false)
UNION ALL SELECT 'users', user_id, 'missing_field' FROM users
WHERE average_stars IS NULL OR review_count IS NULL OR useful IS NULL OR fans IS NULL
   OR funny IS NULL OR cool IS NULL OR member_since IS NULL
UNION ALL SELECT 'users', user_id, 'bad_date' FROM users
WHERE member_since IS NOT NULL AND (NOT regexp_matches(member_since, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
   OR try_cast(strptime(member_since, '%Y-%m-%d') AS DATE) IS NULL)
UNION ALL SELECT 'businesses', business_id, 'missing_field' FROM businesses
WHERE stars IS NULL OR review_count IS NULL OR is_open IS NULL
UNION ALL SELECT 'businesses', business_id, 'bad_attributes' FROM businesses
WHERE attributes IS NOT NULL AND (NOT json_valid(attributes)
   OR json_type(attributes::JSON) NOT IN ('OBJECT', 'NULL'))
UNION ALL SELECT 'businesses', business_id, 'bad_price' FROM businesses
WHERE attributes IS NOT NULL AND json_valid(attributes)
  AND json_type(attributes, {_PRICE_PATH}) IS NOT NULL
  AND json_type(attributes, {_PRICE_PATH}) NOT IN ('NULL', 'UBIGINT', 'BIGINT')
  AND NOT (json_type(attributes, {_PRICE_PATH}) = 'VARCHAR'
           AND regexp_matches(json_extract_string(attributes, {_PRICE_PATH}), '^\\s*[+-]?[0-9]+\\s*$'))
UNION ALL SELECT 'checkins', business_id, 'missing_field' FROM checkins WHERE time IS NULL"""

CHECKIN_TOTALS_BY_BUSINESS_SQL = """SELECT business_id, count(*) AS checkin_rows,
  CAST(sum(coalesce(list_sum(map_values(time)), 0)) AS BIGINT) AS num_checkin
FROM checkins GROUP BY business_id"""

PROFILE_RATING_GAP_SQL = _with(_RR) + """, um AS (
  SELECT m.user_id, m.mean, CAST(u.average_stars AS DOUBLE) AS profile
  FROM (SELECT user_id, avg(stars) AS mean FROM rr GROUP BY user_id) m
  JOIN users u ON u.user_id = m.user_id),
bm AS (
  SELECT m.business_id, m.mean, CAST(b.stars AS DOUBLE) AS profile
  FROM (SELECT business_id, avg(stars) AS mean FROM rr GROUP BY business_id) m
  JOIN businesses b ON b.business_id = m.business_id)
SELECT 'user' AS entity, count(*) AS ids_compared, avg(abs(profile - mean)) AS mean_abs_gap,
       avg(CASE WHEN abs(profile - mean) <= 0.5 THEN 1.0 ELSE 0.0 END) AS share_within_half_star,
       corr(profile, mean) AS correlation FROM um
UNION ALL
SELECT 'business', count(*), avg(abs(profile - mean)),
       avg(CASE WHEN abs(profile - mean) <= 0.5 THEN 1.0 ELSE 0.0 END),
       corr(profile, mean) FROM bm"""

# In-memory sizes used for broadcast decisions: 16 bytes per row and per text, the
# text's own bytes, and 8 per number (profiles: 16 numbers; user features: 7).
_BROADCAST_BUDGET = 128 * 1024 * 1024


def _sizing(name: str, fact: str, entity: str, key: str, numbers: int) -> str:
    size = f"(SELECT CAST(coalesce(sum(32 + coalesce(strlen({key}), 0) + 8 * {numbers}), 0) AS BIGINT) FROM {entity})"
    return f"""SELECT '{name}' AS join_name, (SELECT count(*) FROM {entity}) AS entity_rows,
  {size} AS entity_bytes, {size} <= {_BROADCAST_BUDGET} AS broadcast,
  (SELECT count(*) FROM {fact}) AS fact_rows, hottest_key,
  n / (SELECT count(*) FROM {fact}) AS hottest_share
FROM (SELECT {key} AS hottest_key, count(*) AS n FROM {fact}
      GROUP BY {key} ORDER BY n DESC, {key} ASC LIMIT 1)"""


JOIN_SIZING_REPORT_SQL = _with(_RR, _RP, _UF, *_PROFILE_CTES) + "\nUNION ALL\n".join([
    _sizing("ratings_businesses", "rr", "prof", "business_id", 16),
    _sizing("ratings_users", "rr", "uf", "user_id", 7),
    _sizing("pairs_businesses", "rp", "prof", "business_id", 16),
    _sizing("pairs_users", "rp", "uf", "user_id", 7),
])

SIMILAR_BUSINESSES_SQL = _with(_RR) + """SELECT business_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity, common_raters FROM (
  WITH rated AS (SELECT user_id, business_id, avg(stars) AS r FROM rr GROUP BY ALL),
  gaps AS (SELECT user_id, business_id, r - avg(r) OVER (PARTITION BY user_id) AS gap FROM rated),
  dev AS (SELECT user_id, business_id, CASE WHEN abs(gap) < 1e-9 THEN 0.0 ELSE gap END AS d FROM gaps),
  len AS (SELECT business_id, sum(d * d) AS l FROM dev GROUP BY business_id),
  met AS (SELECT a.business_id, b.business_id AS similar_id, sum(a.d * b.d) AS product, count(*) AS common_raters
          FROM dev a JOIN dev b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
  sim AS (SELECT met.business_id, similar_id, product / sqrt(x.l * y.l) AS similarity, common_raters
          FROM met JOIN len x ON x.business_id = met.business_id JOIN len y ON y.business_id = similar_id
          WHERE x.l * y.l > 0 AND common_raters >= 2)
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(similarity, 12) DESC, similar_id) AS rank
  FROM sim WHERE similarity > 1e-9) WHERE rank <= 10"""

FEATURE_DRIFT_SQL = _with(_RR, _RP, _UF, *_PROFILE_CTES, f"train AS ({_matrix('rr')})", f"score AS ({_matrix('rp')})") + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM score) AS n_score,
  (SELECT avg({c}) FROM train) AS mean_train, (SELECT avg({c}) FROM score) AS mean_score, max(abs(upto_train - upto_score)) AS max_gap
FROM (SELECT sum(t) OVER up / sum(t) OVER () AS upto_train, sum(s) OVER up / sum(s) OVER () AS upto_score
      FROM (SELECT v, sum(t) AS t, sum(s) AS s FROM (SELECT {c} AS v, 1 AS t, 0 AS s FROM train
            UNION ALL SELECT {c}, 0, 1 FROM score) GROUP BY v) WINDOW up AS (ORDER BY v))""" for c in _FEATURES)

# Reference SQL by query name.
REFERENCE_SQL = {
    "read_ratings": READ_RATINGS_SQL,
    "read_pairs": READ_PAIRS_SQL,
    "drop_header_lines": DROP_HEADER_LINES_SQL,
    "read_user_profiles": READ_USER_PROFILES_SQL,
    "read_checkins": READ_CHECKINS_SQL,
    "read_photos": READ_PHOTOS_SQL,
    "tenure_days": TENURE_DAYS_SQL,
    "price_tier": PRICE_TIER_SQL,
    "noise_one_hot": NOISE_ONE_HOT_SQL,
    "attire_one_hot": ATTIRE_ONE_HOT_SQL,
    "attire_ordinal": ATTIRE_ORDINAL_SQL,
    "attribute_count": ATTRIBUTE_COUNT_SQL,
    "true_attribute_count": TRUE_ATTRIBUTE_COUNT_SQL,
    "category_size": CATEGORY_SIZE_SQL,
    "category_count_split": CATEGORY_COUNT_SPLIT_SQL,
    "checkin_totals": CHECKIN_TOTALS_SQL,
    "photo_counts": PHOTO_COUNTS_SQL,
    "user_features": USER_FEATURES_SQL,
    "business_features": BUSINESS_FEATURES_SQL,
    "business_profile": BUSINESS_PROFILE_SQL,
    "business_activity_counts": BUSINESS_ACTIVITY_COUNTS_SQL,
    "attach_checkins": ATTACH_CHECKINS_SQL,
    "attach_photos": ATTACH_PHOTOS_SQL,
    "ratings_with_users": RATINGS_WITH_USERS_SQL,
    "ratings_with_businesses": RATINGS_WITH_BUSINESSES_SQL,
    "pairs_with_users": PAIRS_WITH_USERS_SQL,
    "pairs_with_businesses": PAIRS_WITH_BUSINESSES_SQL,
    "training_matrix": TRAINING_MATRIX_SQL,
    "feature_tables_job": TRAINING_MATRIX_SQL,
    "scoring_matrix_drop": SCORING_MATRIX_DROP_SQL,
    "scoring_matrix": SCORING_MATRIX_DROP_SQL,
    "scoring_matrix_impute": SCORING_MATRIX_IMPUTE_SQL,
    "impute_means": IMPUTE_MEANS_SQL,
    "user_means": USER_MEANS_SQL,
    "business_means": BUSINESS_MEANS_SQL,
    "pair_coverage": PAIR_COVERAGE_SQL,
    "orphan_checkins": ORPHAN_CHECKINS_SQL,
    "orphan_photos": ORPHAN_PHOTOS_SQL,
    "repeated_checkin_businesses": REPEATED_CHECKIN_BUSINESSES_SQL,
    "duplicate_rating_pairs": DUPLICATE_RATING_PAIRS_SQL,
    "rating_key_skew": RATING_KEY_SKEW_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "header_row_counts": HEADER_ROW_COUNTS_SQL,
    "feature_summary": FEATURE_SUMMARY_SQL,
    "rating_rmse": RATING_RMSE_SQL,
    "error_histogram": ERROR_HISTOGRAM_SQL,
    "mean_baseline_rmse": MEAN_BASELINE_RMSE_SQL,
    "write_predictions": WRITE_PREDICTIONS_SQL,
    "input_violations": INPUT_VIOLATIONS_SQL,
    "stream_training_rows": TRAINING_MATRIX_SQL,
    "stream_photo_counts": PHOTO_COUNTS_SQL,
    "stream_checkin_totals": CHECKIN_TOTALS_BY_BUSINESS_SQL,
    "upsert_business_profiles": BUSINESS_PROFILE_SQL,
    "profile_rating_gap": PROFILE_RATING_GAP_SQL,
    "similar_businesses": SIMILAR_BUSINESSES_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "join_sizing_report": JOIN_SIZING_REPORT_SQL,
}

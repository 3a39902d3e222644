"""DuckDB SQL stating the results of the jobs that plain SQL can express.

Each statement reads the same tables, registered as views under their names,
and computes a job's result from the source columns independently of the Spark
code, so tests can compare the two.  Shared pieces are common table
expressions; field numbers in SQL lists are 1-based (field ``i`` of a record
is ``fs[i + 1]``).
"""

# -- shared common table expressions ----------------------------------------

# One record per delivery, its tab-separated fields, and the resolved logs.
# A vertex column takes its latest written value; two values written in the
# same batch resolve to the larger one, as in the Spark code.
_RECORDS = """
rec AS (SELECT seq, any_value(value) AS value FROM gkg_feed GROUP BY seq),
f AS (SELECT seq, string_split(value, chr(9)) AS fs FROM rec)"""

_VERTICES = """
v AS (
  SELECT name,
         arg_max(community, {'b': batch_id, 'v': community}) FILTER (WHERE community IS NOT NULL) AS community,
         arg_max(comm2, {'b': batch_id, 'v': comm2}) FILTER (WHERE comm2 IS NOT NULL) AS comm2,
         arg_max(fullrun, {'b': batch_id, 'v': fullrun}) FILTER (WHERE fullrun IS NOT NULL) AS fullrun
  FROM entities GROUP BY name)"""

_EDGES = """
e AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight FROM relations GROUP BY src, dst)"""


def _mentions(field_index: int, name: str) -> str:
    """Positioned, well-formed ``name,offset`` items of a field (0-based index)."""
    return f"""
{name}_items AS (
  SELECT seq, coalesce(fs[1], '') AS record_id,
         list_filter(string_split(coalesce(fs[{field_index + 1}], ''), ';'), lambda x: x <> '') AS its
  FROM f),
{name}_pos AS (SELECT seq, record_id, its, generate_subscripts(its, 1) AS i FROM {name}_items),
{name}_split AS (
  SELECT seq, record_id, CAST(i - 1 AS INTEGER) AS pos, string_split(its[i], ',') AS p FROM {name}_pos),
{name} AS (
  SELECT seq, record_id, pos, p[1] AS name, TRY_CAST(trim(p[2]) AS INTEGER) AS "offset"
  FROM {name}_split
  WHERE len(p) >= 2 AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+')
    AND TRY_CAST(trim(p[2]) AS INTEGER) IS NOT NULL)"""


def _pairs(mentions: str, name: str) -> str:
    """Unordered pairs of differently named mentions of one record within 1000 characters."""
    return f"""
{name} AS (
  SELECT a.seq, a.pos AS pos_a, b.pos AS pos_b, a.name AS name_a, b.name AS name_b,
         a."offset" AS offset_a, b."offset" AS offset_b
  FROM {mentions} a JOIN {mentions} b ON a.seq = b.seq AND a.pos < b.pos
  WHERE abs(CAST(a."offset" AS BIGINT) - CAST(b."offset" AS BIGINT)) <= 1000 AND a.name <> b.name)"""


def _graph(pairs: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT least(name_a, name_b) AS src, greatest(name_a, name_b) AS dst, CAST(count(*) AS BIGINT) AS weight
  FROM {pairs} GROUP BY 1, 2)"""


_FEED_GRAPH = _RECORDS + "," + _mentions(12, "pm") + "," + _pairs("pm", "pairs") + "," + _graph("pairs", "fg")

# -- store reads --------------------------------------------------------------

READ_VERTICES = "WITH" + _VERTICES + "\nSELECT name, community, comm2, fullrun FROM v"

READ_EDGES = "WITH" + _EDGES + "\nSELECT src, dst, weight FROM e"

READ_SAMPLE_EDGES = """
SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight FROM sample_relations GROUP BY src, dst"""

GRAPH_SIZE = """
SELECT (SELECT count(DISTINCT name) FROM entities) AS vertices,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM relations)) AS edges"""

VERTEX_LOOKUP = "WITH" + _VERTICES + """
SELECT v.name, v.community, v.comm2, v.fullrun FROM v JOIN watchlist w ON v.name = w.name"""

NEIGHBOR_LOOKUP_OUT = "WITH" + _EDGES + """
SELECT w.name, e.dst AS neighbor, e.weight FROM e JOIN watchlist w ON e.src = w.name"""

_BOTH = _EDGES + """,
both_sides AS (
  SELECT w.name, e.dst AS neighbor, e.weight FROM e JOIN watchlist w ON e.src = w.name
  UNION ALL
  SELECT w.name, e.src AS neighbor, e.weight FROM e JOIN watchlist w ON e.dst = w.name WHERE e.src <> e.dst)"""

NEIGHBOR_LOOKUP_BOTH = "WITH" + _BOTH + "\nSELECT name, neighbor, weight FROM both_sides"

TOP_NEIGHBORS = "WITH" + _BOTH + """
SELECT name, CAST(rank AS INTEGER) AS rank, neighbor, weight FROM (
  SELECT name, neighbor, weight,
         row_number() OVER (PARTITION BY name ORDER BY weight DESC, neighbor ASC) AS rank
  FROM both_sides) WHERE rank <= 10"""

LOOKUP_SESSION = "WITH" + _BOTH + """
SELECT w.name,
       EXISTS (SELECT 1 FROM entities x WHERE x.name = w.name) AS found,
       CAST((SELECT count(*) FROM e WHERE e.src = w.name) AS BIGINT) AS out_degree,
       CAST((SELECT count(*) FROM both_sides b WHERE b.name = w.name) AS BIGINT) AS degree,
       CAST(coalesce((SELECT sum(weight) FROM both_sides b WHERE b.name = w.name), 0) AS BIGINT) AS strength
FROM watchlist w"""

RESET_COMMUNITIES = "WITH" + _VERTICES + "\nSELECT name, name AS community, fullrun FROM v"

PRUNE_EDGES = "WITH" + _EDGES + "\nSELECT src, dst, weight FROM e WHERE weight >= 2"

LIMIT_EDGES = "WITH" + _EDGES + "\nSELECT src, dst, weight FROM e ORDER BY src, dst LIMIT 1000"

ENDPOINT_VERTICES = "WITH" + _VERTICES + "," + _EDGES + """,
lim AS (SELECT src, dst FROM e ORDER BY src, dst LIMIT 1000)
SELECT name, community, comm2, fullrun FROM v
WHERE name IN (SELECT src FROM lim) OR name IN (SELECT dst FROM lim)"""

LABEL_COMMUNITIES = "WITH" + _VERTICES + """
SELECT v.name, coalesce(l.community, v.name) AS community, true AS fullrun
FROM v LEFT JOIN community_labels l ON l.id = v.name"""

COMMUNITY_SIZES = "WITH" + _VERTICES + """
SELECT coalesce(l.community, v.name) AS community, CAST(count(*) AS BIGINT) AS members
FROM v LEFT JOIN community_labels l ON l.id = v.name GROUP BY 1"""

PERSIST_COMMUNITIES = "WITH" + _VERTICES + """
SELECT v.name, coalesce(l.community, v.name) AS community, v.comm2, true AS fullrun
FROM v LEFT JOIN community_labels l ON l.id = v.name"""

LIKELY_LINKS = """
WITH l AS (SELECT src AS a, dst AS b FROM relations WHERE src <> dst UNION SELECT dst, src FROM relations WHERE src <> dst),
d AS (SELECT a, count(*) AS n FROM l GROUP BY a)
SELECT x.a AS watched, y.b AS name, count(*) AS shared, sum(1 / ln(d.n)) AS score
FROM l x JOIN l y ON y.a = x.b JOIN d ON d.a = x.b
WHERE x.a IN (SELECT name FROM watchlist) AND y.b <> x.a
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.a = x.a AND l.b = y.b)
GROUP BY 1, 2"""

TRACK_COMMUNITIES = "WITH" + _VERTICES + """,
p AS (SELECT v.community AS o, coalesce(l.community, v.name) AS c FROM v LEFT JOIN community_labels l ON l.id = v.name),
o AS (SELECT o, count(*) AS n FROM p WHERE o IS NOT NULL GROUP BY o),
c AS (SELECT c, count(*) AS n FROM p GROUP BY c),
s AS (SELECT c, o, count(*) AS both, count(*) / (any_value(c.n) + any_value(o.n) - count(*)) AS overlap, any_value(o.n) AS n
      FROM p JOIN o USING (o) JOIN c USING (c) GROUP BY c, o),
r AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY overlap DESC, o) AS of_new,
             row_number() OVER (PARTITION BY o ORDER BY overlap DESC, c) AS of_old FROM s)
SELECT c.c AS community, c.n AS members, r.o AS previous, coalesce(r.overlap, 0) AS overlap,
       c.n - coalesce(r.both, 0) AS joined, coalesce(r.n - r.both, 0) AS departed, coalesce(r.of_old = 1, false) AS continues
FROM c LEFT JOIN r ON r.c = c.c AND r.of_new = 1"""

# -- records ------------------------------------------------------------------

PROJECT_FIELDS = "WITH" + _RECORDS + """
SELECT seq, coalesce(fs[1], '') AS record_id, coalesce(fs[2], '') AS date,
       coalesce(fs[4], '') AS source_name, coalesce(fs[5], '') AS document_id FROM f"""

PERSON_MENTIONS = "WITH" + _RECORDS + "," + _mentions(12, "pm") + """
SELECT seq, record_id, pos, name, "offset" FROM pm"""

ORGANIZATION_MENTIONS = "WITH" + _RECORDS + "," + _mentions(14, "om") + """
SELECT seq, record_id, pos, name, "offset" FROM om"""


def _list_items(field_index: int) -> str:
    return f"list_filter(string_split(coalesce(fs[{field_index + 1}], ''), ';'), lambda x: x <> '')"


ARTICLE_THEMES = "WITH" + _RECORDS + f""",
t AS (SELECT seq, {_list_items(7)} AS its FROM f),
tp AS (SELECT seq, its, generate_subscripts(its, 1) AS i FROM t)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, its[i] AS theme FROM tp"""

ARTICLE_ENTITIES = "WITH" + _RECORDS + f""",
t AS (SELECT seq, 'person' AS kind, {_list_items(11)} AS its FROM f
      UNION ALL SELECT seq, 'organization' AS kind, {_list_items(13)} AS its FROM f),
tp AS (SELECT seq, kind, its, generate_subscripts(its, 1) AS i FROM t)
SELECT seq, kind, CAST(i - 1 AS INTEGER) AS pos, its[i] AS name FROM tp"""

ARTICLE_NAMES = "WITH" + _RECORDS + f""",
t AS (SELECT seq, {_list_items(22)} AS its FROM f),
tp AS (SELECT seq, its, generate_subscripts(its, 1) AS i FROM t),
s AS (SELECT seq, CAST(i - 1 AS INTEGER) AS pos, regexp_replace(its[i], '[|]+$', '') AS stripped FROM tp)
SELECT seq, pos, string_split(stripped, '|')[-1] AS name FROM s WHERE stripped <> ''"""

# -- graph construction -------------------------------------------------------

PROXIMITY_PAIRS = "WITH" + _RECORDS + "," + _mentions(12, "pm") + "," + _pairs("pm", "pairs") + """
SELECT seq, pos_a, pos_b, name_a, name_b, offset_a, offset_b FROM pairs"""

CANONICAL_EDGES = "WITH" + _RECORDS + "," + _mentions(12, "pm") + "," + _pairs("pm", "pairs") + """
SELECT seq, pos_a, pos_b, least(name_a, name_b) AS src, greatest(name_a, name_b) AS dst FROM pairs"""

RECORDS_TO_GRAPH = "WITH" + _FEED_GRAPH + "\nSELECT src, dst, weight FROM fg"

EDGE_WEIGHTS = RECORDS_TO_GRAPH

ORGANIZATION_GRAPH = (
    "WITH" + _RECORDS + "," + _mentions(14, "om") + "," + _pairs("om", "opairs") + "," + _graph("opairs", "og")
    + "\nSELECT src, dst, weight FROM og"
)

EXTRACT_VERTICES = "WITH" + _RECORDS + "," + _mentions(12, "pm") + """
SELECT DISTINCT name, name AS community, false AS fullrun FROM pm"""

BATCH_STATS = "WITH" + _RECORDS + "," + _mentions(12, "pm") + "," + _pairs("pm", "pairs") + """
SELECT (SELECT count(*) FROM rec) AS records, (SELECT count(*) FROM pm) AS mentions,
       (SELECT count(*) FROM pairs) AS pairs"""

MERGE_VERTICES = "WITH" + _VERTICES + "," + _RECORDS + "," + _mentions(12, "pm") + """,
names AS (SELECT name FROM v UNION SELECT name FROM pm)
SELECT n.name,
       CASE WHEN v.name IS NOT NULL THEN v.community ELSE n.name END AS community,
       CASE WHEN v.name IS NOT NULL THEN v.fullrun ELSE false END AS fullrun
FROM names n LEFT JOIN v ON v.name = n.name"""

UNION_EDGES = "WITH" + _EDGES + "," + _FEED_GRAPH + """
SELECT src, dst, weight, 'store' AS side FROM e
UNION ALL SELECT src, dst, weight, 'batch' AS side FROM fg"""

APPEND_GRAPH = "WITH" + _EDGES + "," + _FEED_GRAPH + """
SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight
FROM (SELECT * FROM e UNION ALL SELECT * FROM fg) GROUP BY src, dst"""

ACCUMULATE_EDGES = APPEND_GRAPH

UPSERT_VERTICES = "WITH" + _VERTICES + "," + _RECORDS + "," + _mentions(12, "pm") + """,
names AS (SELECT name FROM v UNION SELECT name FROM pm)
SELECT n.name,
       CASE WHEN n.name IN (SELECT name FROM pm) THEN n.name ELSE v.community END AS community,
       v.comm2,
       CASE WHEN n.name IN (SELECT name FROM pm) THEN false ELSE v.fullrun END AS fullrun
FROM names n LEFT JOIN v ON v.name = n.name"""

STREAM_PERSIST = APPEND_GRAPH

STREAM_PERSIST_VERTICES = "WITH" + _VERTICES + "," + _RECORDS + "," + _mentions(12, "pm") + """,
names AS (SELECT name FROM v UNION SELECT name FROM pm)
SELECT n.name, v.community,
       CASE WHEN n.name IN (SELECT name FROM pm) THEN n.name ELSE v.comm2 END AS comm2,
       CASE WHEN n.name IN (SELECT name FROM pm) THEN false ELSE v.fullrun END AS fullrun
FROM names n LEFT JOIN v ON v.name = n.name"""

STREAM_APPEND = "WITH" + _VERTICES + "," + _EDGES + "," + _FEED_GRAPH + """,
base AS (
  SELECT * FROM (SELECT src, dst, weight FROM e ORDER BY src, dst LIMIT 1000)
  WHERE src IN (SELECT name FROM v) AND dst IN (SELECT name FROM v))
SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight
FROM (SELECT * FROM base UNION ALL SELECT * FROM fg) GROUP BY src, dst"""

STREAM_REFRESH = "WITH" + _VERTICES + "," + _EDGES + "," + _FEED_GRAPH + """,
sample AS (SELECT src, dst, weight FROM e ORDER BY src, dst LIMIT 1000),
names AS (SELECT name FROM v UNION SELECT name FROM pm),
grown AS (SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight
          FROM (SELECT * FROM sample UNION ALL SELECT * FROM fg) GROUP BY src, dst)
SELECT src, dst, weight FROM grown
WHERE src IN (SELECT name FROM names) AND dst IN (SELECT name FROM names)"""

# -- stream windows -------------------------------------------------------------

_ARRIVALS = """
arr AS (SELECT seq, any_value(ts) AS ts, any_value(value) AS value FROM gkg_feed GROUP BY seq),
starts AS (
  SELECT seq, value, date_trunc('second', ts) - to_seconds(k) AS window_start
  FROM arr, range(0, 10) r(k))"""

WINDOWED_RECORD_COUNTS = "WITH" + _ARRIVALS + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS records
FROM starts GROUP BY window_start"""

WINDOWED_EDGES = "WITH" + _ARRIVALS + "," + _RECORDS + "," + _mentions(12, "pm") + "," + _pairs("pm", "pairs") + """
SELECT s.window_start, s.window_start + INTERVAL 10 SECOND AS window_end,
       least(p.name_a, p.name_b) AS src, greatest(p.name_a, p.name_b) AS dst, count(*) AS weight
FROM pairs p JOIN starts s ON s.seq = p.seq GROUP BY 1, 2, 3, 4"""

# -- fingerprints -----------------------------------------------------------------

# Whitespace as the JVM's regular expressions define it.
_WS = "[ \\t\\n\\x0B\\f\\r]"

_SHINGLES = f"""
w AS (
  SELECT doc_id, text,
         regexp_replace(regexp_replace(text, '{_WS}+', ' ', 'g'), ' $', '') AS t
  FROM article_texts),
ws AS (
  SELECT doc_id, text,
         CASE WHEN text = '' THEN [''] WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ' ') END AS words
  FROM w),
sh AS (
  SELECT doc_id, text,
         CASE WHEN len(words) = 1 THEN words
              ELSE [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] END AS shingles
  FROM ws),
sp AS (SELECT doc_id, text, shingles, len(shingles) AS n, generate_subscripts(shingles, 1) AS i FROM sh),
units AS (
  SELECT doc_id, text, n, CAST(i - 1 AS INTEGER) AS pos,
         flatten(list_transform(
           list_transform(list_filter(string_split(shingles[i], ''), lambda c: c <> ''), lambda c: unicode(c)),
           lambda cp: CASE WHEN cp > 65535
                      THEN [55296 + ((cp - 65536) >> 10), 56320 + ((cp - 65536) & 1023)]
                      ELSE [cp] END)) AS u
  FROM sp),
hashed AS (
  SELECT doc_id, text, n, pos,
         list_reduce(list_prepend(CAST(0 AS BIGINT), list_transform(u, lambda x: CAST(x AS BIGINT))),
                     lambda acc, x: (acc * 31 + x) % 4294967296) AS h
  FROM units)"""

SHINGLE_TABLE = "WITH" + _SHINGLES + """
SELECT doc_id, pos, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS hash
FROM hashed"""


def _simhash(weight: str) -> str:
    bits = " + ".join(
        f"CASE WHEN sum(CASE WHEN (h >> {b}) & 1 = 1 THEN {weight} ELSE -({weight}) END) > 0 "
        f"THEN {1 << b} ELSE 0 END"
        for b in range(32)
    )
    return "WITH" + _SHINGLES + f""",
fp AS (SELECT doc_id, CAST({bits} AS BIGINT) AS simhash FROM hashed GROUP BY doc_id)
SELECT a.doc_id, coalesce(fp.simhash, 0) AS simhash FROM article_texts a LEFT JOIN fp USING (doc_id)"""


SIMHASH_TABLE = _simhash("1")

WEIGHTED_SIMHASH_TABLE = _simhash("(n - pos)")

FINGERPRINT_REPORT = f"""
WITH fps AS ({SIMHASH_TABLE})
SELECT doc_id, simhash,
       CAST(CASE WHEN simhash >= 2147483648 THEN simhash - 4294967296 ELSE simhash END AS INTEGER) AS signed_hash,
       lpad(bin(simhash), 32, '0') AS bits
FROM fps"""

_WORDED = f"(SELECT doc_id FROM article_texts WHERE NOT regexp_full_match(text, '{_WS}*'))"

FINGERPRINT_GROUPS = f"""
WITH fps AS ({SIMHASH_TABLE})
SELECT simhash, count(*) AS docs, min(doc_id) AS first_doc
FROM fps WHERE doc_id IN {_WORDED} GROUP BY simhash HAVING count(*) >= 2"""


def _near(fingerprints: str) -> str:
    return f"""
WITH fps AS (SELECT * FROM ({fingerprints}) WHERE doc_id IN {_WORDED})
SELECT a.doc_id AS a, b.doc_id AS b, CAST(bit_count(xor(a.simhash, b.simhash)) AS INTEGER) AS distance
FROM fps a JOIN fps b ON a.doc_id < b.doc_id
WHERE bit_count(xor(a.simhash, b.simhash)) <= 3"""


NEAR_DUPLICATE_PAIRS = _near(SIMHASH_TABLE)

WEIGHTED_NEAR_DUPLICATE_PAIRS = _near(WEIGHTED_SIMHASH_TABLE)

# -- typed record fields --------------------------------------------------------


def _field_items(field_index: int) -> str:
    """Rows ``(seq, pos, item)`` of a list field's non-empty items."""
    return f"""
items AS (SELECT seq, {_list_items(field_index)} AS its FROM f),
item_pos AS (SELECT seq, its, generate_subscripts(its, 1) AS i FROM items),
item_rows AS (SELECT seq, CAST(i - 1 AS INTEGER) AS pos, its[i] AS item FROM item_pos)"""


def _pieces(text: str) -> str:
    """Pieces of a ``#`` tuple with trailing empty pieces dropped."""
    return f"string_split(regexp_replace({text}, '#+$', ''), '#')"


def _is_int(text: str) -> str:
    return f"regexp_full_match(trim({text}), '[+-]?[0-9]+')"


def _coordinate(text: str) -> str:
    return f"CASE WHEN {text} = '' THEN CAST(0 AS FLOAT) ELSE TRY_CAST({text} AS FLOAT) END"


def _location_ok(p: str) -> str:
    return (
        f"(len({p}) >= 7 AND {_is_int(p + '[1]')} AND TRY_CAST({p}[1] AS INTEGER) IS NOT NULL"
        f" AND {_coordinate(p + '[5]')} IS NOT NULL AND {_coordinate(p + '[6]')} IS NOT NULL)"
    )


def _location_struct(p: str) -> str:
    return (
        f"{{'location_type': TRY_CAST({p}[1] AS INTEGER), 'name': {p}[2], 'country_code': {p}[3],"
        f" 'adm1_code': {p}[4], 'latitude': {_coordinate(p + '[5]')}, 'longitude': {_coordinate(p + '[6]')},"
        f" 'feature_id': {p}[7]}}"
    )


ARTICLE_LOCATIONS = "WITH" + _RECORDS + "," + _field_items(9) + f""",
parts AS (SELECT seq, pos, {_pieces("item")} AS p FROM item_rows)
SELECT seq, pos, TRY_CAST(p[1] AS INTEGER) AS location_type, p[2] AS name, p[3] AS country_code,
       p[4] AS adm1_code, {_coordinate("p[5]")} AS latitude, {_coordinate("p[6]")} AS longitude, p[7] AS feature_id
FROM parts WHERE {_location_ok("p")}"""

ARTICLE_COUNTS = "WITH" + _RECORDS + "," + _field_items(5) + f""",
parts AS (SELECT seq, pos, {_pieces("item")} AS p FROM item_rows),
located AS (
  SELECT seq, pos, p, CASE WHEN len(p) > 4 THEN {_pieces("array_to_string(p[4:], '#')")} END AS lp FROM parts)
SELECT seq, pos, p[1] AS count_type, TRY_CAST(p[2] AS BIGINT) AS num, p[3] AS object_type,
       CASE WHEN len(p) > 4 THEN {_location_struct("lp")} END AS location
FROM located
WHERE len(p) >= 3 AND {_is_int("p[2]")} AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND (len(p) <= 4 OR {_location_ok("lp")})"""

_TONE_NAMES = ("score", "positive_score", "negative_score", "polarity", "activity_density", "self_density", "word_count")

ARTICLE_TONE = "WITH" + _RECORDS + "," + _field_items(16) + f""",
parts AS (SELECT seq, pos, {_pieces("item")} AS p FROM item_rows)
SELECT seq, pos, {", ".join(f"TRY_CAST(p[{i + 1}] AS FLOAT) AS {n}" for i, n in enumerate(_TONE_NAMES))}
FROM parts
WHERE len(p) >= 5
  AND {" AND ".join(f"(len(p) < {i + 1} OR TRY_CAST(p[{i + 1}] AS FLOAT) IS NOT NULL)" for i in range(7))}"""

ORDER_MENTIONS = "WITH" + _RECORDS + "," + _mentions(12, "pm") + """
SELECT seq, list({'name': name, 'offset': "offset"} ORDER BY "offset", pos) AS mentions FROM pm GROUP BY seq"""

# -- store tables -----------------------------------------------------------------

CREATE_GRAPH_TABLES = """
SELECT * FROM (VALUES
  ('entities', 1, 'name', 'string'), ('entities', 2, 'community', 'string'),
  ('entities', 3, 'comm2', 'string'), ('entities', 4, 'fullrun', 'boolean'),
  ('entities', 5, 'batch_id', 'bigint'),
  ('relations', 1, 'src', 'string'), ('relations', 2, 'dst', 'string'),
  ('relations', 3, 'weight', 'bigint'), ('relations', 4, 'batch_id', 'bigint'),
  ('sample_relations', 1, 'src', 'string'), ('sample_relations', 2, 'dst', 'string'),
  ('sample_relations', 3, 'weight', 'bigint'), ('sample_relations', 4, 'batch_id', 'bigint')
) t(table_name, ordinal, column_name, data_type)"""

READ_RECORD_STREAM = """
SELECT seq, any_value(ts) AS ts, any_value(host) AS host, any_value(value) AS value FROM gkg_feed GROUP BY seq"""

# -- triangles --------------------------------------------------------------------

TRIANGLE_STATS = "WITH" + _VERTICES + """,
s AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM relations WHERE src <> dst),
ends AS (SELECT a AS name FROM s UNION ALL SELECT b FROM s),
deg AS (SELECT name, count(*) AS degree FROM ends GROUP BY name),
tri AS (
  SELECT x.a AS u, x.b AS v, y.b AS w FROM s x JOIN s y ON x.a = y.a AND x.b < y.b
  JOIN s z ON z.a = x.b AND z.b = y.b),
per AS (SELECT name, count(*) AS t FROM (SELECT u AS name FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri) GROUP BY name),
names AS (SELECT name FROM v UNION SELECT name FROM deg)
SELECT n.name, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree, CAST(coalesce(p.t, 0) AS BIGINT) AS triangles,
       CASE WHEN coalesce(d.degree, 0) >= 2 THEN 2.0 * coalesce(p.t, 0) / (d.degree * (d.degree - 1)) ELSE 0.0 END AS clustering
FROM names n LEFT JOIN deg d ON d.name = n.name LEFT JOIN per p ON p.name = n.name"""


COMMUNITY_QUALITY = "WITH" + _VERTICES + "," + _EDGES + """,
lab AS (SELECT v.name, coalesce(l.community, v.name) AS community FROM v LEFT JOIN community_labels l ON l.id = v.name),
ends AS (SELECT e.weight, ls.community AS cs, ld.community AS cd
         FROM e LEFT JOIN lab ls ON ls.name = e.src LEFT JOIN lab ld ON ld.name = e.dst),
sides AS (
  SELECT cs AS community, 1 AS n, weight AS w, 0 AS b FROM ends WHERE cs = cd
  UNION ALL SELECT cs, 0, 0, weight FROM ends WHERE cs IS NOT NULL AND cs IS DISTINCT FROM cd
  UNION ALL SELECT cd, 0, 0, weight FROM ends WHERE cd IS NOT NULL AND cd IS DISTINCT FROM cs),
per AS (SELECT community, sum(n) AS ie, sum(w) AS iw, sum(b) AS bw FROM sides GROUP BY community),
mem AS (SELECT community, count(*) AS members FROM lab GROUP BY community)
SELECT m.community, m.members, CAST(coalesce(p.ie, 0) AS BIGINT) AS internal_edges,
       CAST(coalesce(p.iw, 0) AS BIGINT) AS internal_weight, CAST(coalesce(p.bw, 0) AS BIGINT) AS boundary_weight,
       CASE WHEN 2 * coalesce(p.iw, 0) + coalesce(p.bw, 0) > 0
            THEN coalesce(p.bw, 0) / (2 * coalesce(p.iw, 0) + coalesce(p.bw, 0)) ELSE 0.0 END AS conductance
FROM mem m LEFT JOIN per p ON p.community = m.community"""


def _listed(statement: str, value: str, where: str = "") -> str:
    """Per record, the rows of ``statement`` as a list in ``pos`` order."""
    return f"(SELECT seq, list({value} ORDER BY pos) AS l FROM ({statement}) {where} GROUP BY seq)"


_COUNT_VALUE = "{'count_type': count_type, 'num': num, 'object_type': object_type, 'location': location}"
_LOCATION_VALUE = (
    "{'location_type': location_type, 'name': name, 'country_code': country_code, 'adm1_code': adm1_code,"
    " 'latitude': latitude, 'longitude': longitude, 'feature_id': feature_id}"
)
_TONE_VALUE = "{" + ", ".join(f"'{n}': {n}" for n in _TONE_NAMES) + "}"
_MENTION_VALUE = """{'name': name, 'offset': "offset"}"""

ARTICLES = f"""
WITH full_records AS (
  SELECT seq, string_split(value, chr(9)) AS fs
  FROM (SELECT seq, any_value(value) AS value FROM gkg_feed GROUP BY seq)
  WHERE len(string_split(value, chr(9))) >= 23),
counts AS {_listed(ARTICLE_COUNTS, _COUNT_VALUE)},
themes AS {_listed(ARTICLE_THEMES, "theme")},
locations AS {_listed(ARTICLE_LOCATIONS, _LOCATION_VALUE)},
persons AS {_listed(ARTICLE_ENTITIES, "name", "WHERE kind = 'person'")},
person_mentions AS {_listed(PERSON_MENTIONS, _MENTION_VALUE)},
organizations AS {_listed(ARTICLE_ENTITIES, "name", "WHERE kind = 'organization'")},
organization_mentions AS {_listed(ORGANIZATION_MENTIONS, _MENTION_VALUE)},
tone AS {_listed(ARTICLE_TONE, _TONE_VALUE)},
all_names AS {_listed(ARTICLE_NAMES, "name")}
SELECT r.seq, coalesce(r.fs[1], '') AS record_id, coalesce(r.fs[2], '') AS date,
       CASE WHEN {_is_int("r.fs[3]")} THEN TRY_CAST(trim(r.fs[3]) AS INTEGER) END AS source_collection_id,
       coalesce(r.fs[4], '') AS source_name, coalesce(r.fs[5], '') AS document_id,
       coalesce(c.l, []) AS counts, coalesce(th.l, []) AS themes, coalesce(lo.l, []) AS locations,
       coalesce(pe.l, []) AS persons, coalesce(pm.l, []) AS person_mentions,
       coalesce(og.l, []) AS organizations, coalesce(om.l, []) AS organization_mentions,
       coalesce(tn.l, []) AS tone, coalesce(an.l, []) AS all_names
FROM full_records r
LEFT JOIN counts c USING (seq) LEFT JOIN themes th USING (seq) LEFT JOIN locations lo USING (seq)
LEFT JOIN persons pe USING (seq) LEFT JOIN person_mentions pm USING (seq)
LEFT JOIN organizations og USING (seq) LEFT JOIN organization_mentions om USING (seq)
LEFT JOIN tone tn USING (seq) LEFT JOIN all_names an USING (seq)"""


def _positions(field_index: int) -> str:
    """``(seq, pos)`` of every non-empty item of a list field."""
    return (
        f"SELECT seq, CAST(i - 1 AS INTEGER) AS pos FROM (SELECT seq, its, generate_subscripts(its, 1) AS i"
        f" FROM (SELECT seq, {_list_items(field_index)} AS its FROM f))"
    )


# A field's rejected items are its items that the field's parser does not return.
QUARANTINE_SUMMARY = "WITH" + _RECORDS + f""",
bad AS (
  SELECT 5 AS field, * FROM ({_positions(5)} EXCEPT SELECT seq, pos FROM ({ARTICLE_COUNTS}))
  UNION ALL SELECT 9, * FROM ({_positions(9)} EXCEPT SELECT seq, pos FROM ({ARTICLE_LOCATIONS}))
  UNION ALL SELECT 12, * FROM ({_positions(12)} EXCEPT SELECT seq, pos FROM ({PERSON_MENTIONS}))
  UNION ALL SELECT 14, * FROM ({_positions(14)} EXCEPT SELECT seq, pos FROM ({ORGANIZATION_MENTIONS}))
  UNION ALL SELECT 16, * FROM ({_positions(16)} EXCEPT SELECT seq, pos FROM ({ARTICLE_TONE})))
SELECT field, count(*) AS items, count(DISTINCT seq) AS records FROM bad GROUP BY field"""


MENTION_TIMELINE = "WITH" + _RECORDS + "," + _mentions(12, "pm") + """,
dated AS (
  SELECT seq, date_trunc('hour', make_timestamp(
           CAST(substr(fs[2], 1, 4) AS BIGINT), CAST(substr(fs[2], 5, 2) AS BIGINT), CAST(substr(fs[2], 7, 2) AS BIGINT),
           CAST(substr(fs[2], 9, 2) AS BIGINT), CAST(substr(fs[2], 11, 2) AS BIGINT), CAST(substr(fs[2], 13, 2) AS DOUBLE))) AS period
  FROM f WHERE regexp_full_match(coalesce(fs[2], ''), '[0-9]{14}')),
per AS (SELECT pm.name, d.period, pm.seq, count(*) AS n FROM pm JOIN dated d USING (seq) GROUP BY 1, 2, 3)
SELECT name, period, count(*) AS records, CAST(sum(n) AS BIGINT) AS mentions FROM per GROUP BY name, period"""


#: Job name to the statement stating its result.
ORACLES: dict[str, str] = {
    "read_vertices": READ_VERTICES,
    "read_edges": READ_EDGES,
    "read_sample_edges": READ_SAMPLE_EDGES,
    "graph_size": GRAPH_SIZE,
    "vertex_lookup": VERTEX_LOOKUP,
    "neighbor_lookup_out": NEIGHBOR_LOOKUP_OUT,
    "neighbor_lookup_both": NEIGHBOR_LOOKUP_BOTH,
    "top_neighbors": TOP_NEIGHBORS,
    "lookup_session": LOOKUP_SESSION,
    "reset_communities": RESET_COMMUNITIES,
    "open_graph": RESET_COMMUNITIES,
    "prune_edges": PRUNE_EDGES,
    "limit_edges": LIMIT_EDGES,
    "write_edge_sample": LIMIT_EDGES,
    "endpoint_vertices": ENDPOINT_VERTICES,
    "likely_links": LIKELY_LINKS,
    "label_communities": LABEL_COMMUNITIES,
    "community_sizes": COMMUNITY_SIZES,
    "persist_communities": PERSIST_COMMUNITIES,
    "project_fields": PROJECT_FIELDS,
    "person_mentions": PERSON_MENTIONS,
    "organization_mentions": ORGANIZATION_MENTIONS,
    "article_themes": ARTICLE_THEMES,
    "article_entities": ARTICLE_ENTITIES,
    "article_names": ARTICLE_NAMES,
    "proximity_pairs": PROXIMITY_PAIRS,
    "canonical_edges": CANONICAL_EDGES,
    "records_to_graph": RECORDS_TO_GRAPH,
    "edge_weights": EDGE_WEIGHTS,
    "organization_graph": ORGANIZATION_GRAPH,
    "extract_vertices": EXTRACT_VERTICES,
    "batch_stats": BATCH_STATS,
    "merge_vertices": MERGE_VERTICES,
    "union_edges": UNION_EDGES,
    "append_graph": APPEND_GRAPH,
    "accumulate_edges": ACCUMULATE_EDGES,
    "upsert_vertices": UPSERT_VERTICES,
    "stream_persist": STREAM_PERSIST,
    "stream_persist_vertices": STREAM_PERSIST_VERTICES,
    "stream_append": STREAM_APPEND,
    "stream_refresh": STREAM_REFRESH,
    "windowed_record_counts": WINDOWED_RECORD_COUNTS,
    "article_locations": ARTICLE_LOCATIONS,
    "article_counts": ARTICLE_COUNTS,
    "article_tone": ARTICLE_TONE,
    "articles": ARTICLES,
    "order_mentions": ORDER_MENTIONS,
    "create_graph_tables": CREATE_GRAPH_TABLES,
    "compact_store": READ_EDGES,
    "read_record_stream": READ_RECORD_STREAM,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "mention_timeline": MENTION_TIMELINE,
    "windowed_edges": WINDOWED_EDGES,
    "shingle_table": SHINGLE_TABLE,
    "simhash_table": SIMHASH_TABLE,
    "weighted_simhash_table": WEIGHTED_SIMHASH_TABLE,
    "fingerprint_report": FINGERPRINT_REPORT,
    "fingerprint_groups": FINGERPRINT_GROUPS,
    "near_duplicate_pairs": NEAR_DUPLICATE_PAIRS,
    "weighted_near_duplicate_pairs": WEIGHTED_NEAR_DUPLICATE_PAIRS,
}

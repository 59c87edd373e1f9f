"""DuckDB statements that state what the catalogue jobs return, as an independent check.

Each constant is one self-contained query over the raw tables, registered as views under their table
names (``name_basics``, ``title_basics``, ... ``regional_actresses``). The modelled layers are spelled out
again here as common table expressions, in DuckDB's dialect, so the check shares no code with the Spark
plans. Reports whose output is not fixed (a sample, an approximation, a free-form reconciliation) have
no statement.
"""

from __future__ import annotations

from filmlake.plans.checks import COMPOSITE_KEYS, DEPENDENCIES, FOREIGN_KEYS, PRIMARY_KEYS
from filmlake.schemas import RAW_TABLES, REGIONAL_TABLES, TITLE_TABLES

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _safe_int(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)"


_MONTH = (
    "CASE upper({c}) WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4 "
    "WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8 WHEN 'SEP' THEN 9 "
    "WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 {extra}END"
)

LAYERS = {
    "people": f"""SELECT DISTINCT nconst AS nConst, primaryName, {_safe_int('birthYear')} AS birthYear,
        {_safe_int('deathYear')} AS deathYear, primaryProfession, knownForTitles FROM name_basics""",
    "titles": f"""SELECT DISTINCT tconst AS tConst, titleType, primaryTitle, CAST(startYear AS BIGINT) AS startYear,
        {_safe_int('endYear')} AS endYear, {_safe_int('runtimeMinutes')} AS runtimeMinutes, genres FROM title_basics""",
    "writes": "SELECT DISTINCT writers, tconst AS tConst FROM title_crew WHERE tconst IN (SELECT tconst FROM title_basics)",
    "directs": "SELECT DISTINCT directors, tconst AS tConst FROM title_crew WHERE tconst IN (SELECT tconst FROM title_basics)",
    "ratings": """SELECT DISTINCT tconst AS tConst, averageRating, numVotes FROM title_ratings
        WHERE tconst IN (SELECT tconst FROM title_basics)""",
    "credits": """SELECT DISTINCT tconst AS tConst, nconst AS nConst, job, characters FROM title_principals
        WHERE nconst IN (SELECT nconst FROM name_basics)""",
    "persons": "SELECT nConst, primaryName, birthYear, deathYear FROM people",
    "title_directors": f"""SELECT tok AS director, tConst FROM (
        SELECT tConst, unnest(string_split({_strip('directors')}, ',')) AS tok,
               string_split({_strip('directors')}, ',')[1] AS first_tok FROM directs)
        WHERE first_tok <> '\\N' AND tok IN (SELECT nconst FROM name_basics)""",
    "title_writers": f"""SELECT tok AS writer, tConst FROM (
        SELECT tConst, unnest(string_split({_strip('writers')}, ',')) AS tok,
               string_split({_strip('writers')}, ',')[1] AS first_tok FROM writes)
        WHERE first_tok <> '\\N' AND tok IN (SELECT nconst FROM name_basics)""",
    "known_for": f"""SELECT nConst, unnest(string_split({_strip('knownForTitles')}, ',')) AS tConst
        FROM people WHERE knownForTitles IS NOT NULL""",
    "professions": f"""SELECT nConst, unnest(string_split({_strip('primaryProfession')}, ',')) AS primaryProfession
        FROM people WHERE primaryProfession IS NOT NULL""",
    "credit_roles": """SELECT tConst, nConst, job,
        CASE WHEN characters = '\\N' THEN characters
             WHEN json_valid(characters) AND json_type(characters) = 'ARRAY'
             THEN json_extract_string(characters, '$[0]') END AS characters
        FROM (SELECT DISTINCT * FROM credits)""",
    "roles": "SELECT DISTINCT nConst, tConst, characters FROM credit_roles",
    "titles_flat": """SELECT tConst, titleType, primaryTitle, startYear, endYear, runtimeMinutes,
        coalesce(split_part(genres, ',', 1), '') AS genres FROM titles""",
    "regional_acts": """SELECT Name AS actor, CAST(Height_in_cm_ AS BIGINT) AS height_cm, 'actress' AS job
        FROM regional_actresses UNION ALL
        SELECT Name AS actor, CAST(Height_in_cm_ AS BIGINT) AS height_cm, 'actor' AS job FROM regional_actors""",
    "regional_titles": """SELECT DISTINCT Title AS title, Release_Month AS MMM, CAST(round(Release_Date) AS BIGINT) AS DD,
        CAST("Year" AS BIGINT) AS YYYY, CAST(Highest_Grosser_By_Year_in_crores_ AS DECIMAL(38, 9)) AS croresGrossed
        FROM regional_films""",
    "regional_directs": "SELECT DISTINCT Director AS director, Title AS title FROM regional_films",
    "regional_genres": """SELECT DISTINCT Title AS title, Genre AS genre FROM regional_films
        WHERE Genre IS NOT NULL AND Genre <> 'None'""",
    "regional_cast": """SELECT Title AS title, "Cast" AS names FROM regional_films
        WHERE "Cast" IS NOT NULL AND "Cast" <> 'unknown'""",
    "regional_title_cast": f"SELECT title, unnest(string_split({_strip('names')}, ',')) AS name FROM regional_cast",
    "regional_title_directors": f"""SELECT title, unnest(string_split({_strip('director')}, ',')) AS director
        FROM regional_directs WHERE director IS NOT NULL""",
    "regional_title_genre": f"""SELECT title, split_part(split_part({_strip('genre')}, ',', 1), '/', 1) AS genre
        FROM regional_genres WHERE genre <> 'unknown'""",
    "regional_releases": f"""SELECT title,
        CASE WHEN YYYY BETWEEN 1 AND 9999 AND mon IS NOT NULL THEN TRY(make_date(YYYY, mon, coalesce(DD, 1))) END
            AS releaseDate,
        coalesce(croresGrossed, CAST(0 AS DECIMAL(38, 9))) AS croresGrossed
        FROM (SELECT *, CASE WHEN MMM IS NULL THEN 1 ELSE {_MONTH.format(c='MMM', extra="WHEN 'MM' THEN 1 ")} END AS mon
              FROM regional_titles)""",
    "matched": """SELECT r.title, year(r.releaseDate) AS year, r.croresGrossed, t.tConst, t.genres
        FROM regional_releases r JOIN titles_flat t
          ON r.title = t.primaryTitle AND year(r.releaseDate) = t.startYear""",
}


def with_layers(query: str) -> str:
    """Prefix ``query`` with every layer as a common table expression (DuckDB drops unused ones)."""
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in LAYERS.items())
    return f"WITH {ctes}\n{query}"


def _layer(name: str) -> str:
    return with_layers(f"SELECT * FROM {name}")


# ---------------------------------------------------------------- layers
MODEL_PEOPLE_SQL = _layer("people")
MODEL_TITLES_SQL = _layer("titles")
MODEL_WRITES_SQL = _layer("writes")
MODEL_DIRECTS_SQL = _layer("directs")
MODEL_RATINGS_SQL = _layer("ratings")
MODEL_CREDITS_SQL = _layer("credits")
MODEL_PERSONS_SQL = _layer("persons")
MODEL_ROLES_SQL = _layer("roles")
SPLIT_DIRECTORS_SQL = _layer("title_directors")
SPLIT_WRITERS_SQL = _layer("title_writers")
SPLIT_KNOWN_FOR_SQL = _layer("known_for")
SPLIT_PROFESSIONS_SQL = _layer("professions")
FIRST_CHARACTER_SQL = _layer("credit_roles")
PRIMARY_TITLE_GENRE_SQL = _layer("titles_flat")
MODEL_REGIONAL_TITLES_SQL = _layer("regional_titles")
MODEL_REGIONAL_DIRECTS_SQL = _layer("regional_directs")
MODEL_REGIONAL_GENRES_SQL = _layer("regional_genres")
MODEL_REGIONAL_CAST_SQL = _layer("regional_cast")
MODEL_REGIONAL_ACTS_SQL = _layer("regional_acts")
SPLIT_REGIONAL_CAST_SQL = _layer("regional_title_cast")
SPLIT_REGIONAL_DIRECTORS_SQL = _layer("regional_title_directors")
PRIMARY_REGIONAL_GENRE_SQL = _layer("regional_title_genre")
BUILD_RELEASE_DATE_SQL = _layer("regional_releases")

# ---------------------------------------------------------------- raw-table reports
TOP_RATED_BY_VOTES_SQL = """SELECT * FROM title_ratings WHERE averageRating > 9.9
ORDER BY numVotes DESC NULLS LAST, averageRating DESC NULLS LAST, tconst NULLS FIRST LIMIT 10"""
MOST_CREDITED_PEOPLE_SQL = """SELECT nconst, COUNT(*) AS num FROM title_principals GROUP BY nconst
ORDER BY num DESC, nconst NULLS FIRST LIMIT 10"""
EARLIEST_BORN_SQL = """SELECT * FROM name_basics ORDER BY birthYear NULLS FIRST, nconst NULLS FIRST,
primaryName NULLS FIRST, deathYear NULLS FIRST, primaryProfession NULLS FIRST, knownForTitles NULLS FIRST LIMIT 10"""
OLDEST_ADULT_TITLES_SQL = """SELECT * FROM title_basics WHERE isAdult = 1 AND startYear > 0
ORDER BY startYear NULLS FIRST, tconst NULLS FIRST, titleType NULLS FIRST, primaryTitle NULLS FIRST,
originalTitle NULLS FIRST, isAdult NULLS FIRST, endYear NULLS FIRST, runtimeMinutes NULLS FIRST, genres NULLS FIRST
LIMIT 10"""
TOP_DIRECTOR_LISTS_SQL = """SELECT directors, COUNT(*) AS num FROM title_crew GROUP BY directors
ORDER BY num DESC, directors NULLS FIRST LIMIT 10"""

RATING_REVISIONS_SQL = """SELECT f.tconst, f.n AS n_snapshots, f.averageRating AS first_rating, l.averageRating AS latest_rating,
    round(l.averageRating - f.averageRating, 1) AS rating_change, l.numVotes - f.numVotes AS votes_gained
FROM (SELECT *, COUNT(*) OVER (PARTITION BY tconst) AS n,
             row_number() OVER (PARTITION BY tconst ORDER BY numVotes, averageRating) AS k FROM title_ratings
      WHERE tconst IS NOT NULL) f
JOIN (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) AS k
      FROM title_ratings WHERE tconst IS NOT NULL) l ON f.tconst = l.tconst AND l.k = 1
WHERE f.k = 1 AND f.n > 1"""

# ---------------------------------------------------------------- catalogue reports
BEST_MOVIES_SQL = with_layers("""SELECT t.primaryTitle, r.averageRating FROM titles t JOIN ratings r ON t.tConst = r.tConst
WHERE t.titleType = 'movie' AND r.numVotes > 100
ORDER BY averageRating DESC NULLS LAST, primaryTitle NULLS FIRST LIMIT 10""")
WORST_SERIES_SQL = with_layers("""SELECT t.primaryTitle, r.averageRating FROM titles t JOIN ratings r ON t.tConst = r.tConst
WHERE t.titleType = 'tvSeries' AND r.numVotes > 100
ORDER BY averageRating NULLS FIRST, primaryTitle NULLS FIRST LIMIT 10""")
OLDEST_TITLE_CAST_SQL = with_layers("""SELECT DISTINCT t.startYear, p.tconst, p.nconst, pe.primaryName
FROM titles t JOIN title_principals p ON p.tconst = t.tConst JOIN people pe ON pe.nConst = p.nconst
WHERE t.startYear > 0
ORDER BY startYear NULLS FIRST, tconst NULLS FIRST, nconst NULLS FIRST, primaryName NULLS FIRST LIMIT 10""")
BEST_OF_MOST_VOTED_SQL = with_layers("""SELECT DISTINCT t.primaryTitle, r.averageRating, r.numVotes
FROM ratings r FULL JOIN titles t ON r.tConst = t.tConst WHERE r.numVotes > 1000000
ORDER BY averageRating DESC NULLS LAST, primaryTitle NULLS FIRST, numVotes NULLS FIRST LIMIT 10""")
_BUSIEST_TITLE = """(SELECT primaryTitle FROM titles WHERE startYear > 2005 AND primaryTitle IS NOT NULL
GROUP BY primaryTitle ORDER BY COUNT(*) DESC, primaryTitle LIMIT 1)"""
CAST_OF_TITLE_SQL = with_layers(f"""SELECT DISTINCT t.primaryTitle, pe.primaryName, pe.knownForTitles, t.startYear,
t.runtimeMinutes
FROM titles t FULL JOIN title_principals p ON t.tConst = p.tconst FULL JOIN people pe ON p.nconst = pe.nConst
WHERE t.primaryTitle = {_BUSIEST_TITLE} AND t.startYear > 2005
ORDER BY runtimeMinutes NULLS FIRST, primaryTitle NULLS FIRST, primaryName NULLS FIRST, knownForTitles NULLS FIRST,
startYear NULLS FIRST LIMIT 10""")
_GENRE_RATINGS = """SELECT t.genres, AVG(r.averageRating) AS averageGenreRating
FROM titles_flat t JOIN ratings r ON t.tConst = r.tConst WHERE t.genres <> '' GROUP BY t.genres
ORDER BY averageGenreRating DESC NULLS LAST, genres NULLS FIRST"""
GENRE_RATINGS_SQL = with_layers(_GENRE_RATINGS)
_PROLIFIC = """SELECT d.director, p.primaryName, COUNT(*) AS numberOfFilms
FROM title_directors d JOIN persons p ON d.director = p.nConst
GROUP BY d.director, p.primaryName HAVING COUNT(*) > 2000
ORDER BY numberOfFilms DESC, director NULLS FIRST, primaryName NULLS FIRST LIMIT 30"""
PROLIFIC_DIRECTORS_SQL = with_layers(_PROLIFIC)
PROLIFIC_DIRECTORS_BY_DECADE_SQL = with_layers("""SELECT decade, CAST(rank AS INTEGER) AS rank, director, n_titles FROM (
    SELECT decade, director, n_titles,
           row_number() OVER (PARTITION BY decade ORDER BY n_titles DESC, director) AS rank
    FROM (SELECT CAST(floor(t.startYear / 10) * 10 AS BIGINT) AS decade, d.director, COUNT(DISTINCT d.tConst) AS n_titles
          FROM title_directors d JOIN titles t ON t.tConst = d.tConst WHERE t.startYear IS NOT NULL
          GROUP BY 1, 2))
WHERE rank <= 3 ORDER BY decade, rank""")
WRITER_DIRECTOR_CREDITS_SQL = with_layers("""SELECT p.nConst, p.primaryName, COUNT(*) AS numberOfMovies
FROM (SELECT writer AS id FROM title_writers UNION ALL SELECT director AS id FROM title_directors) u
JOIN persons p ON u.id = p.nConst GROUP BY p.nConst, p.primaryName HAVING COUNT(*) > 3000
ORDER BY numberOfMovies DESC, nConst NULLS FIRST, primaryName NULLS FIRST""")
_UNIQUE_NAME = """(SELECT primaryName FROM (
    SELECT p.primaryName, len(string_split(coalesce(p.knownForTitles, ''), ',')) AS k FROM people p
    WHERE p.primaryName IN (SELECT primaryName FROM people WHERE primaryName IS NOT NULL
                            GROUP BY primaryName HAVING COUNT(*) = 1))
  ORDER BY k DESC, primaryName LIMIT 1)"""
_UNIQUE_TITLES = f"""(SELECT tConst FROM known_for WHERE nConst IN (
    SELECT nConst FROM people WHERE primaryName = {_UNIQUE_NAME}))"""
PERSON_LONGEST_TITLE_SQL = with_layers(f"""SELECT CAST(MAX(runtimeMinutes) AS BIGINT) AS minutes FROM titles
WHERE tConst IN {_UNIQUE_TITLES}""")
PERSON_AVG_RATING_SQL = with_layers(f"""SELECT AVG(averageRating) AS averageRating FROM ratings
WHERE tConst IN {_UNIQUE_TITLES}""")
_RUNTIME_BY_RATING = """SELECT rating,
    CAST(sign(s) * ((abs(s) * 200 + numTitles) // (2 * numTitles)) AS DOUBLE) / CAST(100 AS DOUBLE) AS averageRuntime,
    numTitles
FROM (SELECT CAST(ceil(r.averageRating) AS DOUBLE) AS rating, SUM(t.runtimeMinutes) AS s, COUNT(*) AS numTitles
      FROM titles_flat t JOIN ratings r ON t.tConst = r.tConst WHERE t.runtimeMinutes IS NOT NULL
      GROUP BY CAST(ceil(r.averageRating) AS DOUBLE))
ORDER BY rating DESC"""
RUNTIME_BY_RATING_SQL = with_layers(_RUNTIME_BY_RATING)
_SHARED_NAME = """(SELECT primaryName FROM people WHERE primaryName IS NOT NULL GROUP BY primaryName
ORDER BY COUNT(*) DESC, primaryName LIMIT 1)"""
PERSON_FILMOGRAPHY_SQL = with_layers(f"""SELECT p.primaryName, t.primaryTitle, t.startYear
FROM persons p JOIN known_for k ON p.nConst = k.nConst JOIN titles_flat t ON t.tConst = k.tConst
WHERE p.primaryName = {_SHARED_NAME} ORDER BY startYear NULLS FIRST, primaryTitle NULLS FIRST""")
PERSON_IDS_BY_NAME_SQL = with_layers(f"SELECT nConst FROM people WHERE primaryName = {_SHARED_NAME}")
_SHARED_TITLES = f"""(SELECT tConst FROM known_for WHERE nConst IN (
    SELECT nConst FROM people WHERE primaryName = {_SHARED_NAME}))"""
TITLES_FOR_PEOPLE_SQL = with_layers(f"""SELECT primaryTitle, genres, startYear FROM titles_flat
WHERE tConst IN {_SHARED_TITLES} ORDER BY startYear NULLS FIRST, primaryTitle NULLS FIRST""")
AVG_RATING_FOR_PEOPLE_SQL = with_layers(f"""SELECT AVG(averageRating) AS averageRating FROM ratings
WHERE tConst IN {_SHARED_TITLES}""")

# ---------------------------------------------------------------- regional and cross-catalogue reports
DATED_GROSSERS_SQL = with_layers("""SELECT * FROM regional_titles
WHERE MMM IS NOT NULL AND MMM <> 'None' AND croresGrossed IS NOT NULL""")
RELEASES_PER_MONTH_SQL = with_layers(f"""SELECT CAST(m AS INTEGER) AS month, COUNT(*) AS n_releases
FROM (SELECT {_MONTH.format(c='MMM', extra='')} AS m FROM regional_titles) WHERE m IS NOT NULL GROUP BY m""")
MEAN_ACTOR_HEIGHT_SQL = with_layers("""SELECT job, COUNT(*) AS n_performers, COUNT(height_cm) AS n_with_height,
AVG(height_cm) AS avg_height_cm FROM regional_acts GROUP BY job""")
TITLE_OVERLAP_SQL = with_layers("""SELECT t.primaryTitle, t.startYear FROM titles_flat t
JOIN regional_titles r ON t.primaryTitle = r.title AND t.startYear = r.YYYY""")
_DIRECTOR_COMPARISON = """SELECT m.title, rd.director AS regionalDirector, p.primaryName AS catalogDirector, m.year
FROM matched m JOIN title_directors d ON d.tConst = m.tConst JOIN people p ON p.nConst = d.director
LEFT JOIN regional_title_directors rd ON rd.title = m.title"""
DIRECTOR_COMPARISON_SQL = with_layers(_DIRECTOR_COMPARISON)
_GENRE_COMPARISON = """SELECT g.title, g.genre AS regionalGenre, m.genres AS catalogGenre
FROM regional_title_genre g JOIN matched m ON m.title = g.title"""
GENRE_COMPARISON_SQL = with_layers(_GENRE_COMPARISON)
_GROSS_VS_RATING = """SELECT DISTINCT m.title, m.croresGrossed, r.averageRating
FROM matched m JOIN ratings r ON r.tConst = m.tConst WHERE m.croresGrossed > 0
ORDER BY averageRating NULLS FIRST, title NULLS FIRST, croresGrossed NULLS FIRST"""
GROSS_VS_RATING_SQL = with_layers(_GROSS_VS_RATING)
REGIONAL_FILM_RATINGS_SQL = with_layers("""SELECT DISTINCT m.title, m.year, m.tConst, r.averageRating, r.numVotes
FROM matched m JOIN ratings r ON r.tConst = m.tConst""")
GROSS_RATING_CORRELATION_SQL = with_layers(f"""SELECT COUNT(*) AS n_films,
CASE WHEN COUNT(*) >= 2 AND var_pop(g) > 0 AND var_pop(r) > 0 THEN corr(g, r) END AS correlation,
AVG(g) AS mean_gross, AVG(r) AS mean_rating
FROM (SELECT CAST(croresGrossed AS DOUBLE) AS g, averageRating AS r FROM ({_GROSS_VS_RATING}))""")

# ---------------------------------------------------------------- reporting views
V_RATED_GENRES_SQL = with_layers(f"{_GENRE_RATINGS} LIMIT 20")
V_MOST_DIRECTINGS_SQL = with_layers(f"SELECT primaryName, numberOfFilms FROM ({_PROLIFIC})")
V_AVG_RUNTIME_BY_RATING_SQL = RUNTIME_BY_RATING_SQL
V_SHARED_MOVIES_BY_YEAR_SQL = with_layers(f"""SELECT year, COUNT(*) AS moviesReleased FROM ({_DIRECTOR_COMPARISON})
GROUP BY year ORDER BY year""")
V_SHARED_MOVIES_GENRES_SQL = GENRE_COMPARISON_SQL
V_CRORES_VS_RATING_SQL = GROSS_VS_RATING_SQL
CREATE_REPORTING_VIEWS_SQL = with_layers(
    " UNION ALL ".join(
        f"SELECT '{name}' AS view, (SELECT COUNT(*) FROM ({body})) AS n_rows"
        for name, body in [
            ("v_rated_genres", f"{_GENRE_RATINGS} LIMIT 20"),
            ("v_most_directings", _PROLIFIC),
            ("v_avg_runtime_by_rating", _RUNTIME_BY_RATING),
            ("v_shared_movies_by_year", f"SELECT year FROM ({_DIRECTOR_COMPARISON}) GROUP BY year"),
            ("v_shared_movies_genres", _GENRE_COMPARISON),
            ("v_crores_vs_rating", _GROSS_VS_RATING),
        ]
    )
)

# ---------------------------------------------------------------- checks
PROFILE_CANDIDATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", COUNT(*) AS n_rows, COUNT(DISTINCT "{c}") AS n_distinct,
    COUNT(*) - COUNT("{c}") AS n_null,
    (COUNT(DISTINCT "{c}") = COUNT(*) AND COUNT(*) = COUNT("{c}")) AS is_key FROM {t}"""
    for t, schema in RAW_TABLES.items()
    for c in schema.fieldNames()
)
CHECK_FIRST_NORMAL_FORM_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{f.name}' AS "column", COUNT("{f.name}") AS n_values,
    COUNT(*) FILTER (WHERE len(string_split("{f.name}", ',')) > 1) AS n_multi,
    MAX(len(string_split("{f.name}", ','))) AS max_items,
    COUNT(*) FILTER (WHERE len(string_split("{f.name}", ',')) > 1) > 0 AS is_list FROM {t}"""
    for t, schema in RAW_TABLES.items()
    for f in schema.fields
    if f.dataType.typeName() == "string"
)
_PK = [
    f"""SELECT '{job}' AS "table", '{col}' AS "column", COUNT(*) AS n_rows, COUNT(DISTINCT {col}) AS n_distinct,
    COUNT(*) - COUNT({col}) AS n_null FROM {layer}"""
    for job, layer, col in PRIMARY_KEYS
]
CHECK_PRIMARY_KEY_SQL = with_layers(
    "SELECT *, (n_distinct = n_rows AND n_null = 0) AS ok FROM (" + " UNION ALL ".join(_PK) + ")"
)
_CK = [
    f"""SELECT '{job}' AS "table", '{",".join(cols)}' AS columns, (SELECT COUNT(*) FROM {layer}) AS n_rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(cols)} FROM {layer})) AS n_distinct"""
    for job, layer, cols in COMPOSITE_KEYS
]
CHECK_COMPOSITE_KEY_SQL = with_layers(
    "SELECT *, n_distinct = n_rows AS ok FROM (" + " UNION ALL ".join(_CK) + ")"
)
_ORPHANS = {
    (cj, cc): f"""SELECT c.{cc} AS v FROM {cl} c WHERE c.{cc} IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM {pl} p WHERE p.{pc} = c.{cc})"""
    for cj, cl, cc, pj, pl, pc in FOREIGN_KEYS
}
CHECK_FOREIGN_KEY_SQL = with_layers(
    " UNION ALL ".join(
        f"""SELECT '{cj}' AS child, '{cc}' AS child_column, '{pj}' AS parent, '{pc}' AS parent_column,
        v AS orphan, COUNT(*) AS n_rows FROM ({_ORPHANS[(cj, cc)]}) GROUP BY v"""
        for cj, cl, cc, pj, pl, pc in FOREIGN_KEYS
    )
)
CHECK_DEPENDENCY_SQL = with_layers(
    " UNION ALL ".join(
        f"""SELECT '{job}' AS "table", '{x}' AS determinant, CAST({x} AS VARCHAR) AS value,
        COUNT(DISTINCT row({", ".join(ys)})) AS n_values FROM {layer} WHERE {x} IS NOT NULL GROUP BY {x}
        HAVING COUNT(DISTINCT row({", ".join(ys)})) > 1"""
        for job, layer, x, ys in DEPENDENCIES
    )
)
CATALOG_INTEGRITY_REPORT_SQL = with_layers(
    "SELECT kind, subject, n_violations, n_violations = 0 AS ok FROM ("
    + " UNION ALL ".join(
        [
            f"""SELECT 'primary' AS kind, '{job}({col})' AS subject,
            COUNT(*) - COUNT(DISTINCT {col}) + (COUNT(*) - COUNT({col})) AS n_violations FROM {layer}"""
            for job, layer, col in PRIMARY_KEYS
        ]
        + [
            f"""SELECT 'composite' AS kind, '{job}({",".join(cols)})' AS subject,
            (SELECT COUNT(*) FROM {layer}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(cols)} FROM {layer}))
            AS n_violations"""
            for job, layer, cols in COMPOSITE_KEYS
        ]
        + [
            f"""SELECT 'foreign' AS kind, '{cj}.{cc}->{pj}.{pc}' AS subject,
            (SELECT COUNT(*) FROM ({_ORPHANS[(cj, cc)]})) AS n_violations"""
            for cj, cl, cc, pj, pl, pc in FOREIGN_KEYS
        ]
    )
    + ")"
)

# ---------------------------------------------------------------- loads and round trips
LOAD_TITLE_CATALOG_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", COUNT(*) AS n_rows FROM {t}""" for t in TITLE_TABLES
)
LOAD_REGIONAL_CATALOG_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", COUNT(*) AS n_rows FROM {t}""" for t in REGIONAL_TABLES
)
CSV_ROUND_TRIP_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", COUNT(*) AS n_written, COUNT(*) AS n_read, CAST(0 AS BIGINT) AS n_mismatched
    FROM {t}"""
    for t in RAW_TABLES
)
TSV_TO_CSV_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", COUNT(*) AS n_rows, COUNT(*) AS n_read, CAST(0 AS BIGINT) AS n_mismatched
    FROM {t}"""
    for t in TITLE_TABLES
)

# ---------------------------------------------------------------- refresh jobs
_TITLE_REFRESH = [
    ("model_people", "people"), ("model_titles", "titles"), ("model_writes", "writes"),
    ("model_directs", "directs"), ("model_ratings", "ratings"), ("model_credits", "credits"),
    ("model_persons", "persons"), ("split_directors", "title_directors"), ("split_writers", "title_writers"),
    ("split_known_for", "known_for"), ("split_professions", "professions"), ("first_character", "credit_roles"),
    ("model_roles", "roles"), ("primary_title_genre", "titles_flat"),
]
REFRESH_TITLE_CATALOG_SQL = with_layers(
    " UNION ALL ".join(
        [f"""SELECT '{job}' AS "table", COUNT(*) AS n_rows FROM {layer}""" for job, layer in _TITLE_REFRESH]
        + [
            f"""SELECT 'catalog_integrity_report' AS "table",
            CAST({len(PRIMARY_KEYS) + len(COMPOSITE_KEYS) + len(FOREIGN_KEYS)} AS BIGINT) AS n_rows"""
        ]
    )
)
_REGIONAL_REFRESH = [
    ("model_regional_acts", "regional_acts"), ("model_regional_titles", "regional_titles"),
    ("model_regional_directs", "regional_directs"), ("model_regional_genres", "regional_genres"),
    ("model_regional_cast", "regional_cast"), ("split_regional_cast", "regional_title_cast"),
    ("build_release_date", "regional_releases"), ("split_regional_directors", "regional_title_directors"),
    ("primary_regional_genre", "regional_title_genre"),
]
REFRESH_REGIONAL_CATALOG_SQL = with_layers(
    " UNION ALL ".join(f"""SELECT '{job}' AS "table", COUNT(*) AS n_rows FROM {layer}""" for job, layer in _REGIONAL_REFRESH)
)
CREATE_MODEL_TABLES_SQL = with_layers(" UNION ALL ".join(
    f"""SELECT 'model_{layer}' AS "table", COUNT(*) AS n_rows FROM {layer}"""
    for layer in [
        "people", "titles", "writes", "directs", "ratings", "credits", "persons", "roles",
        "regional_titles", "regional_directs", "regional_genres", "regional_cast", "regional_acts",
    ]
))

# ---------------------------------------------------------------- merges, streams and links
UPSERT_RATINGS_SQL = """SELECT tconst, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) AS rn
    FROM title_ratings) WHERE rn = 1"""
STREAM_RATINGS_UPSERT_SQL = UPSERT_RATINGS_SQL
STREAM_CREDITS_INGEST_SQL = MODEL_CREDITS_SQL
ACTOR_DIRECTOR_LINKS_SQL = with_layers("""SELECT p.nconst AS actor, d.director, COUNT(DISTINCT p.tconst) AS n_titles
FROM title_principals p JOIN title_directors d ON d.tConst = p.tconst
WHERE p.category IN ('actor', 'actress') AND p.nconst IN (SELECT nconst FROM name_basics) AND p.nconst <> d.director
GROUP BY p.nconst, d.director""")
_PLAIN = "trim(regexp_replace(lower({}), '[ \\t\\r\\n]+', ' ', 'g'))"
FILM_CROSSWALK_SQL = with_layers(f"""SELECT f.title, f.year, m.tConst, ['exact', 'text', 'year'][m.quality] AS match
FROM (SELECT DISTINCT Title AS title, Year AS year FROM regional_films) f LEFT JOIN (
    SELECT r.Title, r.Year, t.tConst,
           MIN(CASE WHEN t.startYear <> r.Year THEN 3 WHEN t.primaryTitle <> r.Title THEN 2 ELSE 1 END) AS quality,
           MIN(MIN(CASE WHEN t.startYear <> r.Year THEN 3 WHEN t.primaryTitle <> r.Title THEN 2 ELSE 1 END))
               OVER (PARTITION BY r.Title, r.Year) AS best
    FROM regional_films r JOIN titles t
      ON {_PLAIN.format("t.primaryTitle")} = {_PLAIN.format("r.Title")} AND abs(t.startYear - r.Year) <= 1
    GROUP BY r.Title, r.Year, t.tConst
) m ON m.Title = f.title AND m.Year = f.year AND m.quality = m.best""")

# ---------------------------------------------------------------- actors, performers and versions
_LATEST = "SELECT tconst, arg_max(averageRating, (numVotes, averageRating)) AS r, MAX(numVotes) AS v FROM title_ratings GROUP BY tconst"
ACCLAIMED_MOVIE_ACTORS_SQL = with_layers(f"""SELECT nconst AS nConst, COUNT(*) AS n_movies, COUNT(*) FILTER (r > 8) AS n_acclaimed,
COUNT(*) FILTER (r > 8) / COUNT(*) AS acclaimed_share, AVG(r) AS mean_rating FROM (
    SELECT DISTINCT p.nconst, p.tconst, l.r FROM title_principals p JOIN ({_LATEST}) l ON l.tconst = p.tconst
    WHERE l.v > 100 AND p.category IN ('actor', 'actress') AND p.nconst IN (SELECT nConst FROM people)
      AND p.tconst IN (SELECT tConst FROM titles WHERE titleType = 'movie')) GROUP BY nconst""")
PERFORMER_HEIGHT_BY_DECADE_SQL = """SELECT job, CAST(y // 10 * 10 AS BIGINT) AS decade, COUNT(*) AS n_performers, AVG(h) AS avg_height_cm
FROM (SELECT 'actress' AS job, Height_in_cm_ AS h, Debut_aslead_role AS debut FROM regional_actresses
      UNION ALL SELECT 'actor', a.Height_in_cm_, d.Debut_aslead_role FROM regional_actors a JOIN regional_actor_debuts d USING (Name))
JOIN (SELECT Title, MIN(Year) AS y FROM regional_films GROUP BY Title) ON Title = debut GROUP BY ALL"""
REGIONAL_CAST_PEOPLE_SQL = f"""WITH parts AS (
    SELECT DISTINCT Title, Year, {_strip('part')} AS part
    FROM (SELECT Title, Year, unnest(string_split(lower("Cast"), ',')) AS part FROM regional_films WHERE "Cast" <> 'unknown')
    WHERE {_strip('part')} <> ''),
films AS (SELECT Title, Year, list(part ORDER BY part) AS parts FROM parts GROUP BY Title, Year),
names AS (SELECT Name, list_filter(regexp_split_to_array(lower(Name), '\\s+'), lambda w: w <> '') AS words
          FROM (SELECT Name FROM regional_actors UNION SELECT Name FROM regional_actresses)),
found AS (SELECT Title, Year, list(Name ORDER BY Name) AS performers, flatten(list(words)) AS used
          FROM films JOIN names ON len(words) > 0 AND list_has_all(parts, words) GROUP BY Title, Year)
SELECT f.Title AS title, f.Year AS year, coalesce(performers, []) AS performers,
       list_filter(parts, lambda p: NOT list_contains(coalesce(used, []), p)) AS leftover
FROM films f LEFT JOIN found ON found.Title = f.Title AND found.Year = f.Year"""
TITLE_MASTER_SQL = with_layers("SELECT tConst, " + ", ".join(
    f"CASE WHEN COUNT(DISTINCT {c}) = 1 THEN MIN({c}) END AS {c}"
    for c in ["titleType", "primaryTitle", "startYear", "endYear", "runtimeMinutes", "genres"]
) + ", list_filter([" + ", ".join(
    f"CASE WHEN COUNT(DISTINCT {c}) > 1 THEN '{c}' END"
    for c in ["endYear", "genres", "primaryTitle", "runtimeMinutes", "startYear", "titleType"]
) + """], lambda c: c IS NOT NULL) AS disputed, COUNT(*) AS n_versions
FROM (SELECT * REPLACE (nullif(genres, '') AS genres) FROM titles) GROUP BY tConst""")
RELATED_TITLES_SQL = with_layers(""", known AS (
    SELECT DISTINCT nConst, tConst FROM known_for WHERE tConst IN (SELECT tConst FROM titles)),
fame AS (SELECT tConst, COUNT(*) AS n FROM known GROUP BY tConst),
pairs AS (SELECT a.tConst, b.tConst AS related, COUNT(*) AS shared
          FROM known a JOIN known b ON a.nConst = b.nConst AND a.tConst <> b.tConst GROUP BY a.tConst, b.tConst)
SELECT p.tConst, related, row_number() OVER (
    PARTITION BY p.tConst ORDER BY shared / (x.n + y.n - shared) DESC, shared DESC, related) AS rank,
    shared, shared / (x.n + y.n - shared) AS similarity
FROM pairs p JOIN fame x ON x.tConst = p.tConst JOIN fame y ON y.tConst = related QUALIFY rank <= 10""")

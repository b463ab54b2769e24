"""Reference SQL (DuckDB dialect) stating what the passenger jobs return."""

_MODE = """(SELECT Embarked FROM passenger_manifest WHERE Embarked IS NOT NULL
            GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)"""
_SEX = "CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END"


def _port(col: str) -> str:
    return f"CASE {col} WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END"


IMPUTE_MEDIAN_SQL = """
SELECT PassengerId, coalesce(Age, (SELECT median(Age) FROM passenger_manifest)) AS Age, Age IS NULL AS age_imputed
FROM passenger_manifest"""

IMPUTE_MODE_SQL = f"""
SELECT PassengerId, coalesce(Embarked, {_MODE}) AS Embarked FROM passenger_manifest"""

ENCODE_CATEGORIES_SQL = f"""
SELECT PassengerId, CAST({_SEX} AS INTEGER) AS Sex, CAST({_port('Embarked')} AS INTEGER) AS Embarked
FROM passenger_manifest"""

DROP_COLUMNS_SQL = """
SELECT PassengerId, Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked FROM passenger_manifest"""

PASSENGER_CLEANING_SQL = f"""
SELECT PassengerId, Survived, Pclass, CAST({_SEX} AS INTEGER) AS Sex,
       coalesce(Age, (SELECT median(Age) FROM passenger_manifest)) AS Age, SibSp, Parch, Fare,
       CAST({_port(f'coalesce(Embarked, {_MODE})')} AS INTEGER) AS Embarked
FROM passenger_manifest"""

CSV_INGEST_SQL = """
SELECT * REPLACE (nullif(Name, '') AS Name, nullif(Sex, '') AS Sex, nullif(Ticket, '') AS Ticket, nullif(Cabin, '') AS Cabin,
                  nullif(Embarked, '') AS Embarked) FROM passenger_manifest"""

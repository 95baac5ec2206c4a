"""Which user accounts belong to one person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardeck.operators.components import connected_components
from stardeck.operators.skew import salted_join
from stardeck.session import prepare, read_table, run_dir, save

PHONE_DIGITS = 10


def contact_ids(users: DataFrame) -> DataFrame:
    """``(userid, contact)`` for every email and phone of an account, written alike however they were typed."""
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone:"), F.right(digits, F.lit(PHONE_DIGITS)))),
    )
    return users.select("userid", F.explode(contacts).alias("contact")).where("contact is not null").distinct()


def link_accounts(users: DataFrame) -> DataFrame:
    """``userid``, ``person_id`` (the person's smallest userid) and the number of the person's ``accounts``.

    Accounts are linked by a shared email or phone, over any number of steps. Each
    account is linked to the smallest one with the same contact, so a phone that
    very many accounts share costs one link per account.
    """
    contacts = save(contact_ids(users.where("userid is not null")), run_dir(users.sparkSession, "contact-ids"))
    shared = contacts.groupBy(F.col("contact").alias("same")).agg(F.min("userid").alias("low"), F.count("*").alias("n")).where("n > 1")
    links = salted_join(contacts, shared, "contact", "same", "inner").select(F.col("userid").alias("a"), F.col("low").alias("b"))
    components = connected_components(links)
    accounts = users.select("userid").where("userid is not null").distinct()
    persons = accounts.join(components, F.col("userid") == F.col("node"), "left").select("userid", F.coalesce("component", "userid").alias("person_id"))
    persons = save(persons, run_dir(users.sparkSession, "persons"))
    sizes = persons.groupBy(F.col("person_id").alias("person")).agg(F.count("*").alias("accounts"))
    return salted_join(persons, sizes, "person_id", "person", "inner").select("userid", "person_id", "accounts")


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every account in user staging with the person it belongs to."""
    return link_accounts(read_table(prepare(spark), root, "users_stg"))


# DuckDB statement of the same result, used by the tests as an oracle.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE typed AS (
  SELECT userid, nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email,
    regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM users_stg
), contacts AS (
  SELECT DISTINCT userid, 'email:' || email AS contact FROM typed WHERE email IS NOT NULL
  UNION SELECT DISTINCT userid, 'phone:' || right(digits, 10) FROM typed WHERE length(digits) >= 10
), links AS (
  SELECT DISTINCT a.userid AS a, b.userid AS b FROM contacts a JOIN contacts b USING (contact)
), reach AS (
  SELECT DISTINCT userid AS a, userid AS b FROM users_stg
  UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT a AS userid, min(b) AS person_id, count(*) AS accounts FROM reach GROUP BY a
"""

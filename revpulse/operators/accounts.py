"""Finding the account of a lead by its company's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for any one character. A compared name holds no white space but single spaces.
ANY = "\n"


def compared_name(col: Column | str) -> Column:
    """A company name in lower case, without white space at its ends and with one space for each run inside."""
    return F.trim(F.regexp_replace(F.lower(col), r"\p{IsWhite_Space}+", " "))


def _with_each_replaced(name: Column, by: str) -> Column:
    """The different texts that replacing one character of ``name`` gives."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        name.substr(F.lit(1), i - 1), F.lit(by), name.substr(i + 1, F.length(name)))))


def _form(kind: str, text: Column, edits: int) -> Column:
    """A text to meet on. Long ones are hashed; a hash has 64 characters, so it equals no short text."""
    return F.struct(F.lit(kind).alias("kind"), F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256)).alias("text"),
                    F.lit(edits).alias("edits"))


def match_leads_to_accounts(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Leads without an account whose company is an account's name, give or take one typing error.

    ``edits`` is the smallest number of characters (0 or 1) to insert, delete or replace,
    ``candidates`` the accounts that need no more, and ``account_id`` the only candidate or NULL.
    Blank names match nothing; rows that share a lead_id are copies.

    Two names one edit apart meet on exactly one text: the longer one without a character, or both
    with the same character left open. So accounts are counted per text before the join, and no
    pairs of similar names are built, however many there are. A name's texts grow with the square
    of its length, which suits names but not whole paragraphs.
    """
    name = F.col("name")
    named = accounts.select("account_id", compared_name("account_name").alias("name")).where("name != ''")
    named = named.groupBy("name").agg(F.count(F.lit(1)).alias("accounts"), F.min("account_id").alias("account_id"))
    offered = F.concat(F.array(_form("whole", name, 0)),
                       F.transform(_with_each_replaced(name, ""), lambda t: _form("shortened", t, 0)),
                       F.transform(_with_each_replaced(name, ANY), lambda t: _form("open", t, 0)))
    offers = (named.select("accounts", "account_id", F.explode(offered).alias("form"))
              .groupBy("form.kind", "form.text").agg(F.sum("accounts").alias("accounts"), F.min("account_id").alias("account_id")))

    homeless = (leads.where("account_id IS NULL").select("lead_id", compared_name("company").alias("name"))
                .where("name != ''").distinct())
    sought = F.concat(F.array(_form("whole", name, 0), _form("shortened", name, 1)),
                      F.transform(_with_each_replaced(name, ""), lambda t: _form("whole", t, 1)),
                      F.transform(_with_each_replaced(name, ANY), lambda t: _form("open", t, 1)))
    found = (homeless.select("name").distinct().select("name", F.explode(sought).alias("form")).select("name", "form.*")
             .join(offers, ["kind", "text"]))
    # An equal name also meets on its open texts; those counts are used only where no name is equal.
    best = found.groupBy("name").agg(*[
        F.struct(F.lit(e).alias("edits"), F.sum(F.when(F.col("edits") == e, F.col("accounts"))).alias("candidates"),
                 F.min(F.when(F.col("edits") == e, F.col("account_id"))).alias("account_id")).alias(f"by_{e}") for e in (0, 1)])
    best = best.select("name", F.when(F.col("by_0.candidates") > 0, F.col("by_0")).otherwise(F.col("by_1")).alias("match"))
    return homeless.join(best, "name").select(
        "lead_id", F.when(F.col("match.candidates") == 1, F.col("match.account_id")).alias("account_id"), "match.edits", "match.candidates")

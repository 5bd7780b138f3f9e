"""Jobs that detect attacks, account takeovers and linked accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doorward.analytics import attacks, identities, networks, revocation, sketches
from doorward.functions.secrets import ALL_SCHEMES, PasswordScheme
from doorward.jobs.common import prepare_output_folder
from doorward.plans.groups import count_by
from doorward.sources.snapshots import Source, open_tables


def brute_force_bursts(
    spark: SparkSession, source: Source, min_failures: int = 5
) -> DataFrame:
    """Detect bursts of failed login attempts against a single email."""
    return attacks.detect_brute_force_bursts(
        open_tables(spark, source).login_logs, min_failures=min_failures
    )


def logins_after_failures(
    spark: SparkSession, source: Source, min_failures: int = 5
) -> DataFrame:
    """Detect possible takeovers: successful logins after consecutive failures on the same account."""
    return attacks.detect_logins_after_failures(
        open_tables(spark, source).login_logs, min_failures
    )


def spraying_addresses(
    spark: SparkSession, source: Source, min_emails: int = 10
) -> DataFrame:
    """Detect password spraying: IP addresses that failed on many emails in one hour, and the accounts they accessed."""
    return attacks.detect_password_spraying(
        open_tables(spark, source).login_logs, min_emails
    )


def new_address_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Detect logins from an IP address the account has never logged in from before."""
    return attacks.detect_new_address_logins(open_tables(spark, source).login_logs)


def weak_password_audit(
    spark: SparkSession,
    source: Source,
    schemes: Sequence[PasswordScheme] = ALL_SCHEMES,
    top: int = 20,
) -> DataFrame:
    """Find accounts that use a commonly attempted password, so that it can be reset."""
    tables = open_tables(spark, source)
    return attacks.audit_weak_passwords(
        tables.users, tables.login_attempts, schemes, top
    )


def heavy_failure_sources(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: the emails and IP addresses with the largest shares of all failed attempts."""
    return sketches.find_failure_heavy_hitters(
        open_tables(spark, source).login_logs, min_share
    )


def email_case_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts whose emails differ only in case, and suggest one to keep per duplicate group."""
    tables = open_tables(spark, source)
    return identities.find_email_case_duplicates(tables.users, tables.login_logs)


def mistyped_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Match unknown emails to the likely intended accounts, to distinguish typos from attacks."""
    tables = open_tables(spark, source)
    return identities.find_mistyped_emails(tables.users, tables.login_logs)


def linked_accounts(
    spark: SparkSession, source: Source, public_above: int = 20
) -> DataFrame:
    """Find groups of accounts connected directly or transitively by shared IP addresses."""
    return networks.find_linked_accounts(
        open_tables(spark, source).login_logs, public_above
    )


def spread_address_risk(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Score each account by propagating risk from high-failure IP addresses through the account-address login graph."""
    return networks.propagate_address_risk(
        open_tables(spark, source).login_logs, iterations
    )


def revoked_token_filter(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of revoked tokens to `filter/`, and check access request tokens against it."""
    folder = prepare_output_folder(
        spark, output_dir, "revoked_token_filter", source=source
    )
    tables = open_tables(spark, source)
    bloom = revocation.save_bloom_filter(
        revocation.build_bloom_filter(tables.sessions), f"{folder}/filter"
    )
    request_tokens = (
        tables.access_requests.where("token <> ''")
        .select("token", "request_id")
        .distinct()
    )
    return revocation.screen_tokens(
        bloom, count_by(request_tokens, ["token"], "requests")
    )

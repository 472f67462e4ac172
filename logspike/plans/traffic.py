"""Analyze archived traffic by company, filing and client, and the relationships among them."""

from pyspark.sql import DataFrame, SparkSession

from logspike.graphs.communities import find_communities
from logspike.graphs.paths import find_nearest_sources
from logspike.graphs.rank import page_rank
from logspike.operators import clients, sketches, traffic
from logspike.operators.counts import count_company_windows, count_daily_requests
from logspike.operators.parsing import parse_valid_requests
from logspike.operators.report import get_top_alerts
from logspike.session import default_settings
from logspike.sources.daily import replace_days
from logspike.sources.tables import Tables
from logspike.workspace import new_scratch_path


def company_daily_traffic(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write daily traffic metrics per company. A rerun overwrites the date partitions it covers."""
    requests = _requests(
        spark, folder, "ip", "accession", "code", "size", "idx", "crawler"
    )
    path = f"{store or new_scratch_path(spark, 'daily')}/traffic"
    return replace_days(traffic.summarize_daily_traffic(requests), "log_date", path)


def trending_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top 50 companies by traffic gain over the previous week."""
    return traffic.find_trending(count_daily_requests(_requests(spark, folder)))


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each company's most likely level shift date, after which its baseline would be stale."""
    return traffic.find_level_shifts(count_daily_requests(_requests(spark, folder)))


def top_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's top three filings by number of clients."""
    return traffic.get_most_read_filings(_requests(spark, folder, "ip", "accession"))


def approx_weekly_reach(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Estimate each company's distinct clients over a trailing week from daily sketches."""
    daily_sketches = sketches.build_daily_audience_sketches(
        _requests(spark, folder, "ip")
    )
    path = f"{store or new_scratch_path(spark, 'reach')}/audiences"
    return sketches.estimate_trailing_reach(
        replace_days(daily_sketches, "log_date", path)
    )


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each company's window counts to guide per-company thresholds."""
    return sketches.estimate_count_quantiles(
        count_company_windows(Tables(spark, folder).archive)
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the clients, companies and filings with at least 0.2% of all requests."""
    requests = _requests(spark, folder, "ip", "accession")
    return sketches.find_heavy_hitters(requests, ["ip", "cik", "accession"])


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each client's requests to distinguish focused reading from bulk downloading."""
    return clients.find_sessions(_requests(spark, folder, "ip"))


def robot_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients that behave like bots, whether or not they self-identify as crawlers."""
    return clients.find_robots(_requests(spark, folder, "ip", "crawler"))


def scheduled_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients that poll a company at the same time daily, and their share of its traffic."""
    return clients.find_polling_clients(_requests(spark, folder, "ip"))


def similar_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies whose clients largely overlap."""
    return clients.find_overlapping_audiences(_requests(spark, folder, "ip", "crawler"))


def co_viewed_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each company's five closest peers by direct client transitions between them."""
    return clients.find_closest_peers(_count_client_transitions(spark, folder))


def attention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank companies by PageRank on the client transition graph."""
    with default_settings(spark):
        ranks = page_rank(_count_client_transitions(spark, folder))
    column_mapping = {"node": "cik", "weight_in": "moves_in", "weight_out": "moves_out"}
    return ranks.withColumnsRenamed(column_mapping)


def alert_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Find companies reachable in the peer graph from those in the most recent report."""
    tables = Tables(spark, folder)
    sources = get_top_alerts(tables.alerts, tables.companies, by="timestamp").select(
        "stream_cik"
    )
    edges = co_viewed_peers(spark, folder).select("cik", "peer_cik")
    with default_settings(spark):
        reachable = find_nearest_sources(sources.toDF("node"), edges.toDF("src", "dst"))
    return reachable.select("node", "hops", "source").toDF("cik", "hops", "source_cik")


def peer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of co-viewed companies as a proxy for sectors."""
    with default_settings(spark):
        communities = find_communities(_count_client_transitions(spark, folder))
    members = communities.select("node", "degree", "component", "size")
    return members.toDF("cik", "moves", "community_cik", "community_size")


def _requests(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return parse_valid_requests(Tables(spark, folder).archive, *columns)


def _count_client_transitions(spark: SparkSession, folder: str) -> DataFrame:
    archive = Tables(spark, folder).archive
    return clients.count_transitions(
        parse_valid_requests(archive, "ip", "crawler", keep=["line_id"])
    )

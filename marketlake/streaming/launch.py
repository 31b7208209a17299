"""Launch a streaming job by name for a given landing directory and lake."""

from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing
from marketlake.streaming.alerts import BandAlerts, RevisionAlerts
from marketlake.streaming.bars import BronzeIngest, LatestBars, LiveSilver
from marketlake.streaming.health import FeedHealth
from marketlake.streaming.intraday import IntradayCandles, PollingSessions
from marketlake.streaming.job import StreamJob
from marketlake.streaming.replay import read_landing_stream

STREAM_JOBS = {
    "bronze": BronzeIngest,
    "latest-bars": LatestBars,
    "silver": LiveSilver,
    "candles": IntradayCandles,
    "feed-health": FeedHealth,
    "polling-spells": PollingSessions,
    "band-alerts": BandAlerts,
    "revision-alerts": RevisionAlerts,
}


def create_stream_job(landing: Landing, lake: Lake, name: str) -> StreamJob:
    """Create the named job. All jobs except ``bronze`` write under ``streams/<name>``."""
    job_class = STREAM_JOBS[name]
    if job_class is BronzeIngest:
        return BronzeIngest(lake.spark, lake.root, landing.listings)
    static_inputs = [lake.silver.read()] if job_class is BandAlerts else []
    return job_class(lake.spark, f"{lake.root}/streams/{name}", *static_inputs)


def run_stream(
    landing: Landing, lake: Lake, job: str, every: str | None = None
) -> None:
    """Process files that landed since the job's last run, and keep running if ``every`` is set."""
    stream_job = create_stream_job(landing, lake, job)
    table = "bronze_bars" if isinstance(stream_job, LiveSilver) else "quote_feed"
    stream_job.start(
        read_landing_stream(landing.spark, table, landing.path(table)), every
    ).awaitTermination()

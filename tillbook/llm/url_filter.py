"""Match URLs by host and path against allowlists and blocklists of any size.

Rules are indexed in a ``digest_array`` that stores each rule's verdict and each host's path prefix
lengths, so a URL needs one lookup per parent domain and one per prefix length.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.digest_array import (
    ENTRIES_PER_FILE,
    DigestArray,
    DigestTableMetadata,
    write_digest_files,
)
from tillbook.llm.documents import lower_ascii
from tillbook.llm.shared_files import create_output_folder, qualified
from tillbook.llm.workers import prepare_workers
from tillbook.sources.files import HadoopFileSystem

VERDICTS = ("allow", "block")
MANIFEST_FILE = "rules.json"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Rule keys are "host?path" and host keys are "host#"; hosts and paths contain neither delimiter.
RULE_MARK, HOST_MARK = "?", "#"


def write_url_rules(
    rules: DataFrame,
    folder: str,
    entries_per_file: int = ENTRIES_PER_FILE,
    digest_bits: int = 64,
) -> None:
    """Index ``rules(host, path, verdict)`` in ``folder``, which must not contain any files.

    A null or empty path matches the whole host. Rules with a missing host or an unknown verdict are
    dropped. If duplicate rules have conflicting verdicts, ``block`` takes precedence.
    """
    spark = rules.sparkSession
    folder = create_output_folder(spark, folder)
    rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).select(
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    verdicts = rules.groupBy(F.concat_ws(RULE_MARK, "host", "path").alias("key")).agg(
        F.max("verdict").alias("value")
    )
    path_lengths = rules.groupBy(F.concat("host", F.lit(HOST_MARK)).alias("key")).agg(
        F.concat_ws(" ", F.collect_set(F.length("path").cast("string"))).alias("value")
    )
    metadata = write_digest_files(
        verdicts.union(path_lengths), folder, entries_per_file, digest_bits
    )
    max_host_len = rules.agg(F.max(F.length("host"))).first()[0] or 0
    manifest = {"files": asdict(metadata), "longest_host": max_host_len}
    HadoopFileSystem(spark, folder).create_text(
        f"{folder}/{MANIFEST_FILE}", json.dumps(manifest)
    )


def apply_url_rules(pages: DataFrame, folder: str, default: str = "allow") -> DataFrame:
    """Add or replace ``host, path, rule, verdict`` using the rules indexed in ``folder``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with ASCII
    letters lowercased; the path runs from there to ``?`` or ``#``. A rule matches its host and all
    subdomains by path prefix. The longest match wins, with ties broken by the longer host. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows are evaluated
    independently, so duplicates are preserved. Empty input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    spark = pages.sparkSession
    prepare_workers(spark)
    manifest = json.loads(
        HadoopFileSystem(spark, folder).read_text(f"{folder}/{MANIFEST_FILE}")
    )
    metadata = DigestTableMetadata(
        **{**manifest["files"], "folder": qualified(spark, folder)}
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = DigestArray(metadata)
        for hosts, paths in batches:
            yield _find_best_rules(
                index, hosts.to_pylist(), paths.to_pylist(), manifest["longest_host"]
            )

    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    best_match = match_rules("host", "path")
    return pages.withColumns({"host": lower_ascii(host), "path": path}).withColumns(
        {
            "rule": best_match.rule,
            "verdict": F.coalesce(best_match.verdict, F.lit(default)),
        }
    )


def _get_candidate_domains(host: str, max_host_len: int) -> list[str]:
    """Return the host and its parent domains, skipping any too long to match a rule."""
    suffix = f".{host}"[-max_host_len - 1 :]
    return [suffix[i + 1 :] for i, char in enumerate(suffix) if char == "."]


def _find_best_rules(
    index: DigestArray, hosts: list[str], paths: list[str], max_host_len: int
) -> pa.Array:
    domains_by_host = {
        host: _get_candidate_domains(host, max_host_len) for host in set(hosts)
    }
    domains = list(
        {domain for parents in domains_by_host.values() for domain in parents}
    )
    entries = index.get([domain + HOST_MARK for domain in domains])
    prefix_lengths = {
        domain: list(map(int, (entry or "").split()))
        for domain, entry in zip(domains, entries)
    }
    candidates = [
        (row_idx, domain, path[:length])
        for row_idx, (host, path) in enumerate(zip(hosts, paths))
        for domain in domains_by_host[host]
        for length in prefix_lengths[domain]
        if length <= len(path)
    ]
    lookup_results = index.get(
        [domain + RULE_MARK + prefix for _, domain, prefix in candidates]
    )
    rules = [None] * len(hosts)
    verdicts = [None] * len(hosts)
    for (row_idx, domain, prefix), verdict in zip(candidates, lookup_results):
        if verdict and len(domain + prefix) > len(rules[row_idx] or ""):
            rules[row_idx], verdicts[row_idx] = domain + prefix, verdict
    columns = [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

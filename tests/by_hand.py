"""Naive single-machine reference implementations of logic that cannot be expressed in SQL."""

import csv
import io
import itertools
import math
import re
import zipfile
from collections import Counter
from datetime import datetime
from html.parser import HTMLParser

import numpy as np
import pandas as pd


def number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def pad_cells(cells, width):
    return [*cells, *[None] * width][:width]


class _FirstTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows = []
        self.tables = 0
        self.in_cell = False

    def handle_starttag(self, tag, attrs):
        self.tables += tag == "table"
        if self.tables == 1 and tag == "tr":
            self.rows.append([])
        if self.tables == 1 and tag in ("td", "th"):
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th")

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def page_members(content):
    """Parse constituent rows from an HTML page, or return None if the page is invalid."""
    parser = _FirstTableParser()
    parser.feed(content or "")
    rows = [
        [re.sub(r"(?a)\s+", " ", c).strip(" ") or None for c in row]
        for row in parser.rows
    ]
    required = ["Symbol", "Security", "GICS Sector", "GICS Sub-Industry"]
    if not rows or not set(required) <= set(rows[0]):
        return None
    records = [
        [pad_cells(row, len(rows[0]))[rows[0].index(h)] for h in required]
        for row in rows[1:]
    ]
    return [(symbol and symbol.replace(".", "-"), *rest) for symbol, *rest in records]


def company_answers(content):
    lines = [line for line in (content or "").splitlines()[1:] if line.strip()]
    records = [
        [cell or None for cell in pad_cells(cells, 10)] for cells in csv.reader(lines)
    ]
    return [(*record[:3], *map(number, record[3:8]), *record[8:]) for record in records]


def _open_archive(payload):
    is_zip = (
        payload and payload[:2] == b"PK" and zipfile.is_zipfile(io.BytesIO(payload))
    )
    return zipfile.ZipFile(io.BytesIO(payload)) if is_zip else None


def factor_months(payload):
    """Parse monthly factor rows from a ZIP archive, or return None if the archive is invalid."""
    archive = _open_archive(payload)
    names = (
        [name for name in archive.namelist() if name.lower()[-4:] == ".csv"]
        if archive
        else []
    )
    if not names:
        return None

    def is_monthly(line):
        return re.fullmatch("[0-9]{6}", line.split(",")[0].strip(" \t"))

    lines = re.split("\r?\n", archive.read(names[0]).decode("utf-8", "replace"))
    section = itertools.takewhile(
        str.strip, itertools.dropwhile(lambda x: not is_monthly(x), lines)
    )
    rows = [pad_cells(line.split(","), 5) for line in section if is_monthly(line)]
    return [(period.strip(), *map(number, values)) for period, *values in rows]


def archive_members(payload):
    archive = _open_archive(payload)
    if not archive:
        return [(None, "bad_archive", None)]
    members = []
    for entry in archive.infolist():
        if entry.filename.upper().endswith(".US.TXT"):
            try:
                text = archive.read(entry).decode()
                members.append(
                    (entry.filename, "ok" if text else "empty", text or None)
                )
            except (UnicodeDecodeError, zipfile.BadZipFile):
                members.append((entry.filename, "unreadable", None))
    return members


def parse_price_lines(content):
    header, *rows = [line.split(",") for line in content.splitlines()]
    columns = [name.strip(" <>").upper() for name in header]
    required = ["DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOL"]
    for cells in rows if set(required) <= set(columns) else []:
        date_str, *values = (
            pad_cells(cells, len(columns))[columns.index(name)] for name in required
        )
        try:
            if len(date_str or "") == 8:
                yield (datetime.strptime(date_str, "%Y%m%d"), *map(number, values))
        except ValueError:
            continue


def parse_archive_bars(archives, tickers):
    """Parse raw price history rows from `archives`, a list of (ingestion_date, payload)."""

    def normalize_symbol(symbol):
        return re.sub("[.-]", "", "".join(symbol.upper().split(".US")))

    files = [
        (ingestion_date, normalize_symbol(name.split("/")[-1][:-7]), text)
        for ingestion_date, payload in archives
        for name, status, text in archive_members(payload)
        if status == "ok"
    ]
    file_counts = Counter(
        (ingestion_date, symbol) for ingestion_date, symbol, _ in files
    )
    rows = []
    for ingestion_date, symbol, text in files:
        matching_tickers = [
            ticker for ticker in tickers if normalize_symbol(ticker) == symbol
        ]
        if len(matching_tickers) == file_counts[ingestion_date, symbol] == 1:
            rows += [
                (matching_tickers[0], *bar, ingestion_date)
                for bar in parse_price_lines(text)
            ]
    return rows


def brute_force_min_variance(covariance, lower, upper):
    """Find the minimum-variance weights by enumerating every active set of bound constraints."""
    best_weights, best_variance = None, math.inf
    for active_set in itertools.product((-1, 0, 1), repeat=len(lower)):
        is_free = np.equal(active_set, 0)
        weights = np.where(
            is_free, 0.0, np.where(np.equal(active_set, 1), upper, lower)
        )
        if is_free.any():
            ones = np.ones((is_free.sum(), 1))
            kkt_matrix = np.block(
                [[covariance[is_free][:, is_free], ones], [ones.T, 0]]
            )
            rhs = np.append(-covariance[is_free] @ weights, 1 - weights.sum())
            weights[is_free] = np.linalg.lstsq(kkt_matrix, rhs)[0][:-1]
        in_bounds = np.all(weights >= lower - 1e-12) and np.all(
            weights <= upper + 1e-12
        )
        variance = weights @ covariance @ weights
        if in_bounds and abs(weights.sum() - 1) < 1e-9 and variance < best_variance:
            best_weights, best_variance = weights, variance
    return best_weights


def simulate_portfolio(
    returns: pd.DataFrame, targets: pd.DataFrame, cost_rate=0.001
) -> pd.DataFrame:
    """Simulate daily returns and turnover. Both inputs have a row per date, a column per asset."""
    holdings = None
    last_target_date = None
    daily_results = {}
    for day, asset_returns in returns[returns.index >= targets.index.min()].iterrows():
        target_date = targets.index[targets.index <= day].max()
        turnover = 0.0
        if target_date != last_target_date:
            equity = 1.0 if holdings is None else holdings.sum()
            target_holdings = targets.loc[target_date] * equity
            turnover = (
                0.0
                if holdings is None
                else (target_holdings - holdings).abs().sum() / equity
            )
            holdings = target_holdings
            last_target_date = target_date
        end_holdings = holdings * (1 + asset_returns)
        gross = end_holdings.sum() / holdings.sum() - 1
        daily_results[day], holdings = (
            gross,
            gross - cost_rate * turnover,
            turnover,
        ), end_holdings
    return pd.DataFrame.from_dict(
        daily_results, "index", columns=["gross", "net", "turnover"]
    )


def ledger_metrics(ledger: pd.DataFrame) -> dict:
    equity = np.cumprod(1 + ledger["net"].to_numpy())
    annual_return = equity[-1] ** (252 / len(equity)) - 1
    annual_vol = ledger["net"].std() * 252**0.5
    return {
        "cumulative_return": equity[-1] - 1,
        "cum_gross": np.prod(1 + ledger["gross"]) - 1,
        "annualized_return": annual_return,
        "annualized_vol": annual_vol,
        "sharpe_ratio": annual_return / annual_vol,
        "max_drawdown": min(equity / np.maximum.accumulate(equity)) - 1,
    }

"""Tests comparing the crawl jobs with plain Python reference implementations."""

from collections import defaultdict
from itertools import count

import pytest

from chalkline.plans.crawl import listings, progress, reviews, seeds
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.dom import Element, parse_page
from tests.support.faults import stopped_at_load
from tests.support.tables import DataFolder, day, read_input_rows

# Subrating labels as they appear in the HTML, and the CSS selector for review text.
SUBRATING_LABELS = {
    "academic_progress": "Academic Progress",
    "test_scores": "Test Scores",
    "equity_scores": "Equity",
}
REVIEW_SELECTOR = "div.review-list-column div.five-star-review div.comment > span"

NEXT_PAGE_LINK = '<a class="anchor-button"><i class="icon-chevron-right"></i></a>'
PREVIOUS_PAGE_LINK = '<a class="anchor-button"><i class="icon-chevron-left"></i></a>'


def make_listing_page(
    page_id: int, url: str, next_url: str | None, crawl_id: int = -1
) -> dict:
    html = f'<a class="next_page" href="{next_url}">Next</a>' if next_url else ""
    page = {"page_id": page_id, "crawl_id": crawl_id, "url": url, "html": html}
    return page | {"city": "Lyme", "grade": "e", "fetched_at": day(0)}


@pytest.fixture(scope="module")
def crawl(data_dirs, tmp_path_factory) -> str:
    """Return a data directory of sample pages plus synthetic ones with cyclic or broken links and unusual page numbers."""
    start_urls = {name: f"{name}?gradeLevels=e" for name in "abcde"}
    links = [
        (start_urls["a"], start_urls["a"]),
        (start_urls["b"], "1"),
        ("1", "2"),
        ("2", "3"),
        ("3", "gone"),
        ("3", "2"),
    ]
    links += [(start_urls["c"], start_urls["b"]), (start_urls["d"], "3")]
    listing_pages = [make_listing_page(i - 100, *link) for i, link in enumerate(links)]
    listing_pages.append(make_listing_page(-1, start_urls["e"], "1", crawl_id=-2))

    fetches = [
        ("http:a", 0, ""),
        ("http:b", 1, NEXT_PAGE_LINK),
        ("http:b", 1, NEXT_PAGE_LINK + PREVIOUS_PAGE_LINK),
        ("http:c", 2**31 - 1, ""),
    ]
    fetches += [
        ("http:d", 1, NEXT_PAGE_LINK),
        ("http:d", 1, None),
        ("http:e", -1, NEXT_PAGE_LINK),
        ("http:f", 1, None),
    ]
    review_pages = [
        {
            "page_id": i - 100,
            "review_link": link,
            "page_no": page_no,
            "html": html,
            "fetched_at": day(0),
        }
        for i, (link, page_no, html) in enumerate(fetches)
    ]
    schools = [{"school_name": "Oak", "review_link": link} for link, _, _ in fetches]
    extra_rows = {
        "listing_pages": listing_pages,
        "review_pages": review_pages,
        "raw_school_info": schools,
    }
    tables = {
        name: read_input_rows(data_dirs["sample"], name) + rows
        for name, rows in extra_rows.items()
    }
    return DataFolder(tmp_path_factory.mktemp("crawl")).land(**tables)


def read_school_cards(data_dir: str) -> list[tuple[dict, int, Element]]:
    pages = read_input_rows(data_dir, "listing_pages")
    return [
        (page, *card)
        for page in pages
        for card in enumerate(parse_page(page["html"]).select("li.school-card"), 1)
    ]


def extract_subratings(card: Element) -> dict:
    entries = [
        entry
        for entry in card.select(".subratings .subrating")
        if entry.select(".name")
    ]
    return {
        entry.text_of(".name"): entry.text_of(".circle-rating--xx-small")
        for entry in entries
    }


def read_review_pages(data_dir: str) -> dict[str, dict[int, Element]]:
    pages_by_link = defaultdict(dict)
    for page in sorted(
        read_input_rows(data_dir, "review_pages"), key=lambda page: page["page_id"]
    ):
        if page["html"] is not None:
            pages_by_link[page["review_link"]][page["page_no"]] = parse_page(
                page["html"]
            )
    return pages_by_link


def read_schools_with_review_links(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_input_rows(data_dir, "raw_school_info")
        if (row["review_link"] or "").startswith("http")
    ]


def test_listing_extract_writes_one_batch_and_quarantines_nameless_cards(
    spark, crawl, warehouse
):
    expected = []
    for page, _, card in read_school_cards(crawl):
        address = card.text_of(".address")
        rating = card.text_of(".gs-rating .circle-rating--search-page")
        links = [anchor.attributes.get("href") or "" for anchor in card.select("a")]
        expected.append(
            {
                "school_name": card.text_of("a.name"),
                "address": address and address.partition("•")[0].strip(" "),
                "gs_rating": rating and rating.partition("/")[0],
                **{
                    column: extract_subratings(card).get(label)
                    for column, label in SUBRATING_LABELS.items()
                },
                "school_types": [
                    chip.text for chip in card.select(".filter-chips .filter-chip")
                ],
                "star_rating": card.text_of(".user-rating .five-stars .rating-value"),
                "review_link": next(
                    (link for link in links if "/reviews/" in link), None
                ),
                "school_link": card.link_of("div.header > a"),
                "city": page["city"],
                "page_id": page["page_id"],
            }
        )
    named_cards = [card for card in expected if card["school_name"] is not None]

    assert_same_rows(
        listings.school_listing_extract(spark, crawl, warehouse), named_cards
    )
    assert (
        warehouse.read(listings.NAMELESS_CARDS_TABLE).count()
        == len(expected) - len(named_cards)
        > 0
    )
    assert (
        warehouse.read(listings.RAW_SCHOOLS_TABLE)
        .select("batch_id", "extracted_at")
        .distinct()
        .count()
        == 1
    )


def test_listing_extract_commits_one_batch_per_successful_run_only(
    spark, data_dirs, open_warehouse
):
    card_count = listings.school_listing_extract(
        spark, data_dirs["odd"], open_warehouse()
    ).count()
    with stopped_at_load(1, marked=False):
        listings.school_listing_extract(spark, data_dirs["odd"], open_warehouse())
    listings.school_listing_extract(spark, data_dirs["odd"], open_warehouse())

    batch_counts_df = (
        open_warehouse().read(listings.RAW_SCHOOLS_TABLE).groupBy("batch_id").count()
    )
    assert [batch["count"] for batch in collect_rows(batch_counts_df)] == [
        card_count,
        card_count,
    ]


def test_subratings(spark, crawl):
    expected = [
        {
            "page_id": page["page_id"],
            "card_no": card_no,
            "school_name": card.text_of("a.name"),
        }
        | {"subrating": label, "rating": rating}
        for page, card_no, card in read_school_cards(crawl)
        for label, rating in extract_subratings(card).items()
    ]
    assert_same_rows(listings.listing_subratings(spark, crawl), expected)


@pytest.mark.parametrize("copies_per_block", [reviews.COPIES_PER_BLOCK, 2])
def test_review_extract_joins_reviews_to_each_school_row_by_link(
    spark, crawl, warehouse, monkeypatch, copies_per_block
):
    monkeypatch.setattr(reviews, "COPIES_PER_BLOCK", copies_per_block)
    pages_by_link = read_review_pages(crawl)
    expected = [
        {
            "school_name": school["school_name"],
            "address": school["address"],
            "review_text": review.text,
        }
        for school in read_schools_with_review_links(crawl)
        for page in pages_by_link[school["review_link"]].values()
        for review in page.select(REVIEW_SELECTOR)
        if review.text
    ]
    assert_same_rows(reviews.school_review_extract(spark, crawl, warehouse), expected)

    links = {
        row["review_link"] for row in read_input_rows(crawl, "raw_school_info")
    } - {None}
    invalid_links = {
        row["review_link"]
        for row in collect_rows(warehouse.read(reviews.BAD_REVIEW_LINKS))
    }
    assert (
        invalid_links
        == {link for link in links if not link.startswith("http")}
        != set()
    )


def test_review_backlog(spark, crawl):
    def has_next_page(page: Element) -> bool:
        enabled_buttons = [
            button
            for button in page.select("a.anchor-button")
            if "disabled" not in button.classes
        ]
        return bool(
            enabled_buttons and enabled_buttons[-1].select(".icon-chevron-right")
        )

    pages_by_link = read_review_pages(crawl)
    expected = []
    for link in {
        school["review_link"] for school in read_schools_with_review_links(crawl)
    }:
        pages = pages_by_link[link]
        resume_page = next(page_no for page_no in count(1) if page_no not in pages)
        reasons = {
            "not_started": not pages,
            "gap": pages and resume_page < max(pages),
            "more_pages": pages and has_next_page(pages[max(pages)]),
        }
        if reason := next(filter(reasons.get, reasons), None):
            expected.append(
                {
                    "review_link": link,
                    "reason": reason,
                    "pages_landed": len(pages),
                    "resume_page": resume_page,
                }
            )

    assert {row["reason"] for row in expected} == {"not_started", "gap", "more_pages"}
    assert_same_rows(progress.review_fetch_backlog(spark, crawl), expected)


def test_page_chains(spark, crawl):
    pages = sorted(
        read_input_rows(crawl, "listing_pages"), key=lambda page: page["page_id"]
    )
    latest_pages = {
        (page["crawl_id"], page["url"]): page
        for page in pages
        if page["html"] is not None
    }
    expected = []
    for (crawl_id, start_url), page in latest_pages.items():
        if start_url.endswith(f"?gradeLevels={page['grade']}"):
            visited, url = [], start_url
            while (crawl_id, url) in latest_pages and url not in visited:
                visited.append(url)
                url = parse_page(latest_pages[crawl_id, url]["html"]).link_of(
                    "a.next_page"
                )
            status = (
                "complete" if url is None else "loop" if url in visited else "broken"
            )
            chain = {
                "crawl_id": crawl_id,
                "start_url": start_url,
                "pages": len(visited),
                "last_url": visited[-1],
            }
            expected.append(
                chain
                | {"ending": status, "resume_url": url if status == "broken" else None}
            )

    assert {row["ending"] for row in expected} == {"complete", "loop", "broken"}
    assert_same_rows(progress.listing_page_chains(spark, crawl), expected)


def test_start_urls_read_cities_from_text_file(spark, tmp_path):
    (tmp_path / "crawl_cities.txt").write_text("San Élan \r\n\n", encoding="utf-8")
    urls = [
        row["url"] for row in collect_rows(seeds.crawl_start_urls(spark, str(tmp_path)))
    ]
    assert urls == [
        f"https://listings.example/san-élan/schools/?gradeLevels={grade}"
        for grade in "emh"
    ]

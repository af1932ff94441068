"""Train the block classifier on a bounded sample of pages and apply it to the full dataset."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadpulse.llm.batches import split_batches_by_bytes
from roadpulse.llm.columns import utf8_bytes
from roadpulse.llm.pages.crf import LinearChainCRF, fit_crf
from roadpulse.llm.pages.dom import HEADING_TAGS, Block, parse_page
from roadpulse.llm.pages.features import PageOutline
from roadpulse.llm.pages.layouts import SyntheticPageGenerator
from roadpulse.llm.sampling import bounded_sample

# A page's HTML, and its main text with one block per line.
LabelledPage = tuple[str, str]


def fit_extractor(labelled_pages: Iterable[LabelledPage]) -> LinearChainCRF:
    """Train on labelled pages. A block is a positive example if it equals a main text line."""
    examples = []
    for html, main_text in labelled_pages:
        page, lines = parse_page(html), set(main_text.split("\n"))
        examples.append(
            (PageOutline(page).chain(), [block.text in lines for block in page.blocks])
        )
    return fit_crf(examples)


def build_labelled_sample(
    pages_df: DataFrame,
    max_pages: int = 300,
    max_page_bytes: int = 200_000,
    num_synthetic_pages: int = 600,
    seed: int = 0,
) -> list[LabelledPage]:
    """Build training data for a crawl that has no manual labels.

    At most ``max_pages`` pages of up to ``max_page_bytes`` each are sampled by a hash of their URL
    and HTML. Those with semantic article markup are labelled from that markup. The vocabulary of
    the whole sample is also used to generate ``num_synthetic_pages`` pages in other layouts, so
    that the model generalizes to pages without such markup.
    """
    eligible_df = pages_df.filter(F.octet_length("html").between(1, max_page_bytes))
    sample_df = bounded_sample(eligible_df.select("url", "html"), max_pages, seed)
    rows = sample_df.select(utf8_bytes("html")).collect()
    sample = sorted({html.decode(errors="replace") for (html,) in rows})
    labelled_pages = [
        (html, text) for html in sample if (text := _extract_text_from_markup(html))
    ]

    blocks = (block for html in sample for block in parse_page(html).blocks)
    vocabulary = {
        word for block in blocks for word in block.text.split() if word.isalnum()
    }
    # Adding numbers keeps synthetic blocks distinct even if the vocabulary is very small.
    generator = SyntheticPageGenerator(
        sorted(vocabulary | {str(number) for number in range(1000)}), seed
    )
    return [*labelled_pages, *(generator.compose() for _ in range(num_synthetic_pages))]


def extract_main_text(html: str, model: LinearChainCRF) -> str:
    """Return the blocks the model labels as main text, in document order, one per line."""
    page = parse_page(html)
    main_blocks = compress(page.blocks, model.decode(PageOutline(page).chain()))
    return "\n".join(block.text for block in main_blocks)


def extract_text(
    pages_df: DataFrame,
    model: LinearChainCRF,
    keep_columns: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return one row per input row, with ``keep_columns`` and the main ``text`` of its ``html``.

    The HTML is processed in full. A page that is null, empty or has no article yields an empty
    string. Malformed markup is parsed leniently, and invalid UTF-8 is decoded as U+FFFD. Rows are
    not deduplicated. Other columns are dropped, and a ``text`` column in ``keep_columns`` is
    overwritten. No shuffle is required.
    """
    passthrough_df = pages_df.select(*keep_columns).drop("text")

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            htmls = (
                html.decode(errors="replace") for html in batch["text"].to_pylist()
            )
            texts = pa.array(
                [extract_main_text(html, model) for html in htmls], pa.string()
            )
            yield batch.set_column(batch.num_columns - 1, "text", texts)

    schema = StructType([*passthrough_df.schema, StructField("text", StringType())])
    return pages_df.select(
        *passthrough_df.columns, utf8_bytes("html").alias("text")
    ).mapInArrow(extract_batches, schema)


def _extract_text_from_markup(html: str) -> str:
    """Extract main text using semantic tags; empty if there is no ``<article>`` or ``<main>``."""
    page = parse_page(html)
    outline = PageOutline(page)

    def is_main_text(block: Block) -> bool:
        markers = outline.marks(block)
        is_byline = "header" in markers and block.tag not in HEADING_TAGS
        return (
            outline.landmark in markers and "furniture" not in markers and not is_byline
        )

    return "\n".join(block.text for block in page.blocks if is_main_text(block))

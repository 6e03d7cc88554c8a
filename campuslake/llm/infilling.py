"""Fill-in-middle examples: a text cut in three and put together so that a model learns to write the middle.

Cuts fall between units, which are lines here. An indexable skip list over the units finds where a cut lies in the text:
each node of a lane spans ``FAN`` nodes of the lane below and carries two widths, in units and in code points. A search goes
along a lane while the cut lies beyond the next node, adds up the widths it passes, and goes one lane down.

Draws come from a hash of the key, so a row gets the same example wherever and whenever it is made.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campuslake.llm.storage import add_columns

FAN = 16


class SkipList:
    """Code-point offsets of unit boundaries."""

    def __init__(self, widths: list[int]):
        self.lanes = [[(1, w) for w in widths]]
        while len(self.lanes[-1]) > FAN:
            below = self.lanes[-1]
            spans = (below[i:i + FAN] for i in range(0, len(below), FAN))
            self.lanes.append([(sum(u for u, _ in span), sum(w for _, w in span)) for span in spans])

    def offset(self, rank: int) -> int:
        """Code points before the boundary that follows ``rank`` units."""
        node = units = points = 0
        for lane in reversed(self.lanes):
            while node < len(lane) and units + lane[node][0] <= rank:
                units += lane[node][0]
                points += lane[node][1]
                node += 1
            node *= FAN
        return points


def line_widths(text: str) -> list[int]:
    """Code points of each line with its line feed; a last line may lack one."""
    lines = text.split("\n")
    return [len(line) + 1 for line in lines[:-1]] + ([len(lines[-1])] if lines[-1] else [])


@dataclass(frozen=True)
class Layout:
    """Marks before each part, the share in percent of texts to cut, and of these the share that starts with the suffix.

    No mark may end the way one begins, or a restored text could lose characters to it.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7

    def arrange(self, key: object, text: str | None) -> tuple[str, str, int, int | None, int | None]:
        """Output, form, number of lines, and code points of prefix and middle (null for a plain text)."""
        text = text or ""
        widths = line_widths(text)
        n = len(widths)
        drawn = hashlib.sha256(f"{self.seed}:{'' if key is None else key}".encode()).hexdigest()
        h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
        if not text or any(mark in text for mark in (self.prefix, self.suffix, self.middle)) or h[2] % 100 >= self.rate:
            return text, "plain", n, None, None
        places = SkipList(widths)
        begin, end = (places.offset(rank) for rank in sorted((h[0] % (n + 1), h[1] % (n + 1))))
        parts = self.prefix + text[:begin], self.suffix + text[end:], self.middle + text[begin:end]
        first = h[3] % 100 < self.suffix_first
        return (parts[1] + parts[0] if first else parts[0] + parts[1]) + parts[2], "spm" if first else "psm", n, begin, end - begin


def fill_in_middle(docs: DataFrame, layout: Layout = Layout(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``fim_text``, ``fim_form`` (plain, psm or spm), ``n_units``, ``prefix_chars`` and ``middle_chars``.

    Texts that are null, empty or hold one of the marks stay plain; null counts as empty, and a null key draws as an empty
    one. Repeated rows get the same example. Columns of these names are replaced.
    """
    names = ("fim_text", "fim_form", "n_units", "prefix_chars", "middle_chars")
    whole = F.coalesce(F.col(text), F.lit(""))
    both = F.concat(F.coalesce(F.length(F.col(key).cast("string")), F.lit(0)).cast("string"), F.lit(":"), F.coalesce(F.col(key).cast("string"), F.lit("")), whole)

    def work(found: list[str]) -> dict[str, list]:
        made = []
        for value in found:
            size, _, rest = value.partition(":")
            made.append(layout.arrange(rest[:int(size)], rest[int(size):]))
        return {name: [m[i] for m in made] for i, name in enumerate(names)}

    return add_columns(docs.withColumn("fim_text", both), "fim_text", "fim_text string, fim_form string, n_units long, prefix_chars long, middle_chars long", lambda: work)


def restore(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that an example was made of, from its marks."""
    def after(mark: str) -> Column:
        """What stands between ``mark`` and the next one, or the end."""
        rest = F.substring_index(output, mark, -1)
        return F.substring_index(F.substring_index(F.substring_index(rest, layout.prefix, 1), layout.suffix, 1), layout.middle, 1)

    return F.when(form == "plain", output).otherwise(F.concat(after(layout.prefix), after(layout.middle), after(layout.suffix)))

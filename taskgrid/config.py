"""Field vocabulary, header synonyms and numbering schemes.

The vocabulary is fixed; which of its fields a table carries is inferred per table from its header.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Standard fields in match-priority order (rank 1..10).
FIELDS: tuple[str, ...] = (
    "seq_no",
    "detail_code",
    "source_code",
    "title",
    "lead_unit",
    "support_unit",
    "deliverable",
    "deadline",
    "outcome",
    "note",
)
FIELD_RANK: dict[str, int] = {f: i + 1 for i, f in enumerate(FIELDS)}

# Field names used by stored bronze files and by user-defined numbering schemes, in field order.
STORED_NAMES: dict[str, str] = {
    "seq_no": "tt",
    "detail_code": "chi_tiet",
    "source_code": "ma_goc",
    "title": "ten_nhiem_vu",
    "lead_unit": "don_vi_chu_tri",
    "support_unit": "don_vi_phoi_hop",
    "deliverable": "san_pham",
    "deadline": "thoi_han",
    "outcome": "ket_qua",
    "note": "ghi_chu",
}
# Names under which programs that know stored files expect the columns of tasks.
PUBLISHED_NAMES: dict[str, str] = {
    **STORED_NAMES,
    "group_title": "nhom_nhiem_vu",
    "group_code": "so_nhom_nhiem_vu",
    "task_code": "ma_nhiem_vu",
    "parent_code": "ma_nhiem_vu_cha",
    "depth": "cap_do",
    "has_children": "co_nhiem_vu_con",
    "source_file": "nguon_tai_lieu",
}
FROM_STORED: dict[str, str] = {v: k for k, v in STORED_NAMES.items()}

# Header synonyms per field (Vietnamese header texts), in field-rank order.
SYNONYMS: dict[str, tuple[str, ...]] = {
    "seq_no": ("TT",),
    "detail_code": ("Chi tiết",),
    "source_code": ("Mã nhiệm vụ",),
    "title": ("Tên nhiệm vụ", "Tên nhóm nhiệm vụ", "Công việc", "Nội dung"),
    "lead_unit": ("Đơn vị chủ trì", "Đơn vị thực hiện", "Chủ trì"),
    "support_unit": ("Đơn vị phối hợp", "Phối hợp"),
    "deliverable": ("Sản phẩm",),
    "deadline": ("Thời hạn", "Thời gian hoàn thành", "Số ngày dự kiến"),
    "outcome": ("Kết quả cần đạt", "Kết quả thực hiện"),
    "note": ("Ghi chú",),
}
# Synonyms this short must equal the whole cell; longer ones may appear inside it.
EXACT_MATCH_MAX_LEN = 3

# A table is a task table when its header maps all of these.
REQUIRED_FIELDS: tuple[str, ...] = ("lead_unit", "support_unit")
# Fields whose emptiness marks a PDF row as the tail of a row split at a page break.
IDENTIFIER_FIELDS: tuple[str, ...] = ("seq_no", "detail_code")
# Fields a task takes from its nearest ancestor when its own cell is empty.
INHERITED_FIELDS: tuple[str, ...] = ("lead_unit", "support_unit", "deliverable", "deadline")
# A parent row with none of these is a group heading, not a task.
ASSIGNMENT_FIELDS: tuple[str, ...] = ("lead_unit", "support_unit")
# Fields whose wrapped lines are rejoined in silver.
CLEANED_FIELDS: tuple[str, ...] = ("title", "lead_unit", "support_unit", "deliverable", "deadline")
CODE_FIELDS: tuple[str, ...] = ("seq_no", "detail_code", "source_code")

# PDF tables narrower than this are never task tables.
MIN_COLUMNS = 4
# Rows of a PDF piece pooled for its header; rows of a sheet searched for the header row.
PDF_HEADER_ROWS = 2
SHEET_HEADER_SCAN = 10

SUPPORTED_FORMATS: tuple[str, ...] = ("pdf", "xlsx", "xlsm")

BRONZE_COLUMNS: tuple[str, ...] = ("doc_id", "row_ord", "present_fields") + FIELDS
SILVER_COLUMNS: tuple[str, ...] = (
    "doc_id",
    "row_ord",
    "title",
    "lead_unit",
    "support_unit",
    "deliverable",
    "deadline",
    "outcome",
    "note",
    "group_title",
    "group_code",
    "task_code",
    "parent_code",
    "depth",
    "has_children",
    "source_file",
)


@dataclass(frozen=True)
class Profile:
    """A numbering scheme: where a document keeps its codes and how to read them into paths."""

    name: str
    rank: int
    code_field: str
    parser: str  # "relative" or "absolute"
    join_with: str
    separator: str = "."
    self_segment: str | None = None
    level_patterns: tuple[str, ...] = ()
    keep_parent_as_task: bool = True
    deliverable_field: str | None = None
    drop_fields: tuple[str, ...] = field(default_factory=tuple)

    @property
    def key(self) -> str:
        """Tells schemes apart in column names, also two of the same name."""
        return f"{self.rank}_{self.name.encode().hex()}"


NUMBER_LETTER = Profile(
    name="number_letter",
    rank=1,
    code_field="detail_code",
    parser="relative",
    join_with="",
    level_patterns=(r"^(\d+)$", r"^([a-zđ])\)$"),
    keep_parent_as_task=False,
    deliverable_field=None,
    drop_fields=("seq_no", "detail_code"),
)
DOTTED_CODE = Profile(
    name="dotted_code",
    rank=2,
    code_field="source_code",
    parser="absolute",
    join_with=".",
    separator=".",
    keep_parent_as_task=True,
    deliverable_field="deliverable",
    drop_fields=("source_code", "seq_no"),
)
DECIMAL_INDEX = Profile(
    name="decimal_index",
    rank=3,
    code_field="seq_no",
    parser="absolute",
    join_with=".",
    separator=".",
    self_segment="0",
    keep_parent_as_task=True,
    deliverable_field=None,
    drop_fields=("seq_no",),
)
BUILTIN_PROFILES: tuple[Profile, ...] = (NUMBER_LETTER, DOTTED_CODE, DECIMAL_INDEX)
DEFAULT_PROFILE = NUMBER_LETTER


def _field_name(name: str | None) -> str | None:
    if name is None:
        return None
    return FROM_STORED.get(name, name)


def profile_from_row(row) -> Profile:
    """Build a Profile from a numbering_profiles row (stored field names are translated)."""
    d = row.asDict() if hasattr(row, "asDict") else dict(row)
    return Profile(
        name=d["profile_name"],
        rank=int(d["rank"]),
        code_field=_field_name(d["code_field"]),
        parser=d["parser"],
        join_with=d["join_with"] if d["join_with"] is not None else "",
        separator=d["separator"] if d["separator"] is not None else ".",
        self_segment=d.get("self_segment"),
        level_patterns=tuple(d.get("level_patterns") or ()),
        keep_parent_as_task=bool(d["keep_parent_as_task"]),
        deliverable_field=_field_name(d.get("deliverable_field")),
        drop_fields=tuple(_field_name(x) for x in (d.get("drop_fields") or ())),
    )


def load_profiles(profiles_df) -> list[Profile]:
    """Read user-defined schemes from a small configuration table (a handful of rows).

    The table is configuration, not data: it is collected once to compile Column expressions.
    """
    rows = profiles_df.orderBy("rank", "profile_name").collect()
    return [profile_from_row(r) for r in rows]


def all_profiles(user_profiles=()) -> list[Profile]:
    return list(BUILTIN_PROFILES) + [p for p in user_profiles if p.name not in {b.name for b in BUILTIN_PROFILES}]

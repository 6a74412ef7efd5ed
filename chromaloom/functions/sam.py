"""SQL expressions over the fields of a SAM record."""

# Flag bits of the SAM format.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
FAILED_CHECKS = 512
SUPPLEMENTARY = 2048


def has_flags(on: int = 0, off: int = 0) -> str:
    """Return a SQL predicate that is true when all bits of `on` are set and all bits of `off` are clear."""
    return f"((flag & {on | off}) = {on})"


MAPPED = has_flags(off=UNMAPPED)

# Tags never contain tabs. Searching them as one string keeps the filter in whole-stage codegen.
_TAG_TEXT = r"concat_ws('\t', '', tags)"


def has_tag(name: str) -> str:
    return rf"contains({_TAG_TEXT}, '\t{name}:')"


def integer_tag(name: str) -> str:
    """Return a SQL expression for the value of an integer tag, or null if the tag is missing."""
    tag_expr = (
        rf"substring_index(substring_index({_TAG_TEXT}, '\t{name}:', -1), '\t', 1)"
    )
    return f"if({has_tag(name)}, try_cast(substring_index({tag_expr}, ':', -1) AS int), NULL)"


# Fast path: most CIGAR strings are a single match operation, such as 50M, and need no regex parsing.
_IS_PLAIN_MATCH = "trim(LEADING '0123456789' FROM cigar) = 'M'"


def _cigar_op_length(operation: str) -> str:
    return f"bigint(left({operation}, length({operation}) - 1))"


SPAN_START = "(pos - 1)"

SPAN_END = f"""(pos - 1 + if(
    {_IS_PLAIN_MATCH},
    {_cigar_op_length("cigar")},
    aggregate(regexp_extract_all(cigar, '([0-9]+)[MDN=X]'), 0L, (bases, n) -> bases + bigint(n))
))"""

# Reference intervals covered by M, = and X operations. `previous_end` is the previous block's end, or 0 for the first.
ALIGNED_BLOCKS = f"""if(
    {_IS_PLAIN_MATCH},
    array(named_struct(
        'start_pos', pos - 1, 'end_pos', pos - 1 + {_cigar_op_length("cigar")}, 'previous_end', 0L)),
    aggregate(
        regexp_extract_all(cigar, '[1-9][0-9]*[MDN=X]', 0),
        named_struct('reached', pos - 1, 'blocks', cast(
            array() AS array<struct<start_pos: bigint, end_pos: bigint, previous_end: bigint>>)),
        (walk, op) -> named_struct(
            'reached', walk.reached + {_cigar_op_length("op")},
            'blocks', if(right(op, 1) IN ('D', 'N'), walk.blocks, concat(walk.blocks, array(
                named_struct(
                    'start_pos', walk.reached,
                    'end_pos', walk.reached + {_cigar_op_length("op")},
                    'previous_end', coalesce(try_element_at(walk.blocks, -1).end_pos, 0L)))))),
        walk -> walk.blocks)
)"""

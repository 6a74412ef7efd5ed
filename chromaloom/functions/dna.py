"""SQL expressions over DNA sequences and their quality strings."""

from itertools import product

KMER_LENGTH = 20
KMER_MASK = 4**KMER_LENGTH - 1

# IUPAC codes and their complements; S, W and N are self-complementary.
_BASES = "ACGTRYKMBDHV"
_COMPLEMENTS = "TGCAYRMKVHDB"

_TETRAMERS = ",".join(map("".join, product("ACGT", repeat=4)))


def reverse_complement(bases: str) -> str:
    from_chars = _BASES + _BASES.lower()
    to_chars = _COMPLEMENTS + _COMPLEMENTS.lower()
    return f"reverse(translate({bases}, '{from_chars}', '{to_chars}'))"


def normalize_bases(bases: str) -> str:
    """Replace every character other than A, C, G or T (case-insensitive) with N."""
    return f"regexp_replace({bases}, '[^ACGTacgt]', 'N')"


def to_base4_digits(bases: str) -> str:
    """Map A, C, G and T (case-insensitive) to the base-4 digits 0 to 3. No other character maps to these digits."""
    return f"translate({bases}, 'ACGTacgt0123', '01230123NNNN')"


def packed(base_digits: str) -> str:
    """Pack up to 31 base-4 digits into one integer."""
    return f"bigint(conv({base_digits}, 4, 10))"


def unpack_kmer(kmer: str) -> str:
    """Decode a packed k-mer into bases, looking up four bases at a time."""
    shifts = range(2 * KMER_LENGTH - 8, -1, -8)
    tetramer_exprs = (
        f"split('{_TETRAMERS}', ',')[int(shiftright({kmer}, {n}) & 255)]"
        for n in shifts
    )
    return f"concat({', '.join(tetramer_exprs)})"


def count_quality_at_least(qualities: str, phred: int) -> str:
    """Count the scores in a Phred+33 string that are at least `phred`."""
    return rf"length(regexp_replace({qualities}, r'[\x00-\x{phred + 32:02x}]+', ''))"

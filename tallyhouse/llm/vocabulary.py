"""Load a public byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file_path(
    directory: str | None = None, filename: str = MULTILINGUAL_RANK_FILE
) -> str:
    """Return the path of a rank file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def read_pieces(path: str) -> list[bytes]:
    """Read the tokens of a rank file in rank order. Only the driver needs access to the file.

    Each line contains a Base64-encoded token and its rank. All 256 single bytes must be tokens, so
    that any text can be encoded.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens_by_rank = {
        int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
    }
    if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
        raise ValueError(f"the ranks in {path} do not count from 0 without gaps")
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) != 256:
        raise ValueError(f"{path} lacks some single bytes")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]

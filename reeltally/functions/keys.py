"""Encode, decode and hash record keys: 64-bit ids as eight big-endian, two's-complement bytes."""

# 32-bit MurmurHash2 constants, with the seed used by the Kafka producer.
_MURMUR_SEED = 0x9747B28C
_MURMUR_FACTOR = 0x5BD1E995


def key_bytes(id_expr: str) -> str:
    """Encode an id as a record key, or return null for a null id."""
    return f"unhex(lpad(hex(CAST({id_expr} AS BIGINT)), 16, '0'))"


def key_id(key: str) -> str:
    """Decode the id from a record key, or return null if the key is not exactly eight bytes."""
    return f"IF(length({key}) = 8, CAST(conv(hex({key}), 16, -10) AS BIGINT), NULL)"


def key_hash(id_expr: str) -> str:
    """Return the MurmurHash2 of an id's key bytes, sign bit cleared, or null for a null id."""

    def multiply(value: str) -> str:
        return f"(({value}) * {_MURMUR_FACTOR}L & {0xFFFFFFFF}L)"

    def xor_shift(value: str, bits: int) -> str:
        return f"({value} ^ shiftright({value}, {bits}))"

    state = f"{_MURMUR_SEED ^ 8}L"
    for first_byte_shift in (56, 24):
        word = " + ".join(
            f"(shiftright(BIGINT({id_expr}), {first_byte_shift - 8 * i}) & 255) * {256**i}"
            for i in range(4)
        )
        state = f"({multiply(state)} ^ {multiply(xor_shift(multiply(word), 24))})"
    return f"({xor_shift(multiply(xor_shift(state, 13)), 15)} & {0x7FFFFFFF})"

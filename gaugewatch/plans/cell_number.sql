-- The number in the column "cell", or null. Hexadecimal floats are beyond this cast.
CASE WHEN regexp_full_match(cell, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?|NaN|Infinity)\s*')
    THEN regexp_replace(cell, '[fFdD]?\s*$', '')::DOUBLE
END

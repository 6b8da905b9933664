FROM cleaned

FROM (
    VALUES (1, 'No Discount', 0, 5), (2, '1-5%', 5.01, 10), (3, '6-10%', 10.01, 15), (4, '11-15%', 15.01, 20),
        (5, '16-20%', 20.01, 30), (6, '21%+', 30.01, 100)
) ranges(position, label, lowest, highest)

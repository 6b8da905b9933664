FROM sales
